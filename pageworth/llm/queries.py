"""The corpus operators applied to whole tables with production settings, as functions of (spark, folder of tables).

Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.llm import (
    decontamination,
    embedding_dedup,
    exact_dedup,
    language,
    mixing,
    near_dedup,
    packing,
    sharding,
    token_counts,
    toxicity,
    warc,
    whitening,
)
from pageworth.llm.common import read_table, whole_text
from pageworth.session import scratch_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, part: int) -> Column:
    """Whether a document belongs to one of ``parts`` random parts, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == part


def embedding_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.98, as counts and components."""
    return embedding_dedup.embedding_duplicates(read_table(spark, tables, "embeddings"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents whose sets of word pairs are at least 80 percent alike, as components."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"), words=2)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    return toxicity.score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), fold(5, 0))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the language tags is held out."""
    return language.identify_languages(read_table(spark, tables, "documents"), fold(4, 2))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages written to WARC archives and read back through the capture index."""
    return warc.archived_pages(read_table(spark, tables, "pages"), scratch_folder(spark, "archives"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"))


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in a mixture that gives small sources more room than their size."""
    size = (F.octet_length(whole_text()) + 1).alias("size")  # texts themselves stay out of the shuffle
    docs = read_table(spark, tables, "documents").select("doc_id", "source", size)
    mixed = mixing.mix_sources(docs, size=F.col("size"))
    return mixed.select("document.doc_id", "source", "size", "slot", "place")


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard out of 16 with nearly equal bytes."""
    return sharding.assign_shards(read_table(spark, tables, "documents"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, through a cache that starts empty."""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"),
                                     f"{scratch_folder(spark, 'token-counts')}/counts")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 1,024 tokens."""
    return packing.pack_documents(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings on their four leading principal components."""
    return whitening.whiten(read_table(spark, tables, "embeddings"))


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document also stands in benchmark items."""
    return decontamination.overlap_report(decontamination.benchmark_overlap(
        read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")))
