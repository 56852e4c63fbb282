"""Exported text files: per-page sample lines and keyed number lists.

Lines are tab-separated; the last field is a bracketed, comma-separated list
of numbers (``[1.5, 2, 0.0]``), with or without blanks after the commas.
Parsing is done with built-in string and array functions, so it stays in
the JVM and runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.sources import schemas


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One ``line`` string per row, from a Parquet table of lines or from plain text files."""
    if fmt == "text":
        return spark.read.schema(schemas.TEXT_LINES).text(path).withColumnRenamed("value", "line")
    return spark.read.schema(schemas.TEXT_LINES).parquet(path)


def number_list(text: Column) -> Column:
    """``[v1, v2, ...]`` to ``array<double>``; ``[]`` gives an empty array; order and repeats kept."""
    body = F.regexp_replace(F.regexp_replace(F.trim(text), r"^\[", ""), r"\]$", "")
    items = F.transform(F.split(body, ","), lambda x: F.trim(x).try_cast("double"))
    return F.when(text.isNull(), F.lit(None).cast("array<double>")).when(
        F.trim(body) == "", F.array().cast("array<double>")).otherwise(items)


def list_length(text: Column) -> Column:
    """Count of comma-separated numbers in a bracketed list; ``[]`` gives 0."""
    body = F.trim(F.regexp_replace(F.regexp_replace(F.trim(text), r"^\[", ""), r"\]$", ""))
    return F.when(body == "", F.lit(0)).otherwise(F.size(F.split(body, ","))).cast("int")


def parse_sample_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``page_type \\t page_id \\t cpm \\t n \\t sd \\t [list]`` lines to typed columns.

    The line is split at its first five tabs.  Numbers that do not parse
    (``\\N`` for a missing deviation, for example) become NULL.  ``keep``
    columns of ``lines`` are passed through first.
    """
    parts = F.split(F.col("line"), "\t", 6)
    return lines.select(
        *keep,
        F.get(parts, F.lit(0)).try_cast("int").alias("page_type"),
        F.get(parts, F.lit(1)).alias("page_id"),
        F.get(parts, F.lit(2)).try_cast("double").alias("cpm"),
        F.get(parts, F.lit(3)).try_cast("bigint").alias("n"),
        F.get(parts, F.lit(4)).try_cast("double").alias("sd"),
        number_list(F.get(parts, F.lit(5))).alias("cpms"))


def parse_list_lines(lines: DataFrame) -> DataFrame:
    """``key \\t [list]`` lines to ``key`` (text before the first tab) and the list text."""
    parts = F.split(F.col("line"), "\t", 2)
    return lines.select(F.get(parts, F.lit(0)).alias("key"), F.get(parts, F.lit(1)).alias("list"))


def sample_sizes(df: DataFrame, key_col: str, list_col: str, tag: str) -> DataFrame:
    """Per row: the key, the length of its bracketed number list and a constant tag."""
    return df.select(F.col(key_col).alias("key"), list_length(F.col(list_col)).alias("size"),
                     F.lit(tag).alias("tag"))
