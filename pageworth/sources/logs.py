"""Scans of the shop logs.

Every reader takes an explicit schema (no inference) and a day window.  The
window is a plain ``day BETWEEN start AND end`` filter, so Catalyst pushes it
into the Parquet scan; when the logs are laid out as ``day=...`` partitions it
becomes partition pruning and only the window's files are listed and read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.sources import schemas
from pageworth.sources.sinks import read_text_columns


def in_window(start: str, end: str) -> Column:
    """Inclusive day window on the ``day`` column."""
    return F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the known tables from ``path`` with its declared schema."""
    return spark.read.schema(schemas.LOG_SCHEMAS[name]).parquet(path)


def scan_log(spark: SparkSession, path: str, name: str, start: str | None = None,
             end: str | None = None) -> DataFrame:
    """Read a day-partitioned log over an inclusive day window (whole table if no window)."""
    df = read_table(spark, path, name)
    if start is not None and end is not None:
        df = df.where(in_window(start, end))
    return df


def read_page_stats(spark: SparkSession, path: str, fmt: str = "parquet", mean_col: str = "cpm_avg") -> DataFrame:
    """A page statistics file: Parquet, or comma-separated text with a header, whose mean column has any name.

    A text file may have more columns, in any order; the key, the mean, ``n``
    and ``sd`` are kept, and ``n_gtz`` where it is there.
    """
    if fmt != "csv":
        return read_table(spark, path, "page_stats")
    text = read_text_columns(spark, path, ",")
    types = {"page_type": "int", "page_id": "string", mean_col: "double", "n": "bigint", "n_gtz": "bigint", "sd": "double"}
    return text.select(*[F.col(c).cast(t).alias(c) for c, t in types.items() if c != "n_gtz" or c in text.columns])
