"""From raw documents to packed training sequences, one stored stage after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from pageworth.llm.common import read_table
from pageworth.llm.queries import fold, tokenizer_file
from pageworth.session import stored


def civil(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are not toxic by the examples nearest to them."""
    return toxicity.drop_toxic(docs, read_table(spark, tables, "labels"), fold(5, 0))


def exact(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def distinct(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents with their ``position`` in a mixture that favours small sources."""
    return mixing.mixed_documents(docs).withColumn("position", F.monotonically_increasing_id())


def sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' pieces and their places in training sequences, which follow the mixture."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), order="position")


STAGES = [
    ("toxicity", civil),
    ("exact duplicates", exact),
    ("near duplicates", distinct),
    ("source mixture", mixture),
    ("packed sequences", sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read by the next stage."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
