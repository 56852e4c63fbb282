"""Small helpers that several corpus operators share."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth.session import stored


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(text: Column | str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def with_running_total(rows: DataFrame, group: str, order: list[str], size: str, total: str,
                       chunk_rows: int = 20_000) -> DataFrame:
    """Add ``total``: the sum of ``size`` over the rows that come before, within the row's group.

    A group may hold any share of the rows: it is cut into chunks by a hash of
    ``order``, chunk sums give each chunk its start, and windows run inside
    chunks only.  Rows follow each other by chunk, then by ``order``.  ``group``
    must not be null.
    """
    chunks = max(1, math.ceil(rows.count() / chunk_rows))
    rows = rows.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)))
    earlier_chunks = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "_chunk").agg(F.sum(size).alias("_size"))
              .select(group, "_chunk", F.coalesce(F.sum("_size").over(earlier_chunks), F.lit(0)).alias("_start")))
    earlier_rows = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(starts, [group, "_chunk"])
            .withColumn(total, F.col("_start") + F.coalesce(F.sum(size).over(earlier_rows), F.lit(0)))
            .drop("_chunk", "_start"))


def row_key(usable: Column | None = None) -> Column:
    """A key that tells rows apart even where ids are null or repeat: ``usable``, the id and the hash of the text."""
    known = F.col("doc_id").isNotNull() if usable is None else usable
    return F.struct(known.alias("usable"), F.col("doc_id").alias("id"), F.xxhash64(whole_text()).alias("text"))


def without_rows(docs: DataFrame, dropped: DataFrame, repeated: DataFrame | None = None, key: Column | None = None) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is a ``doc_id`` of ``dropped``, all columns kept.

    Of rows that share a key in ``repeated`` one stays.
    """
    keyed, columns = docs.withColumn("_key", row_key() if key is None else key), docs.columns
    dropped = stored(dropped.select(F.col("doc_id").alias("_key")), "dropped")
    if repeated is not None:
        repeated = stored(repeated.select(F.col("doc_id").alias("_key")), "repeated")
        if not repeated.isEmpty():
            once = keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"])
            return keyed.join(dropped.unionByName(repeated), "_key", "left_anti").unionByName(once).select(*columns)
    return keyed.join(dropped, "_key", "left_anti").select(*columns)
