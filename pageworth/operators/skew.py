"""Skew control for per-user scans and per-user interval joins.

Reload removal, the per-visit running revenue sum and the visit/event
interval join all work "per user" or "per visit".  A single crawler cookie can
hold a large share of all rows, and a plain ``Window.partitionBy(user)`` or an
equi-join on the user would put all of them in one task.  The helpers here
split users into time buckets: ordinary users keep one coarse bucket (a day),
while a heavy user gets buckets whose width is chosen from its busiest ten
minutes so that none holds many more than ``target_rows`` rows.  Where even ten
minutes hold more, time alone does not part the rows: a burst may last a second.
Joins then deal a bucket's rows to several parts by a hash, and scans in time
order use buckets of one second, cut once more by page.

Heavy users are found from the raw scans (user and time columns only), so the
expensive upstream plans are not run twice.  The heavy set has at most
``total_rows / target_rows`` rows, a provable bound; joins against it are left
to adaptive execution, which broadcasts it once its real size is known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SIZE = "_bucket_seconds"
PARTS = "_parts"
#: Order-preserving cuts of one second by page: a page type and the first character of the page id.
PAGE_CUTS = 1 << 10
SPAN_SECONDS = 600
# Bucket of rows whose time is unknown; sorts before every real bucket.
NULL_BUCKET = -(1 << 62)


def busy_users(frames: list[DataFrame], target_rows: int) -> DataFrame:
    """Users with more than ``target_rows`` rows over ``frames``: one count for each user, before any ten minutes are looked at."""
    return (reduce(DataFrame.unionByName, [f.select("user_id") for f in frames]).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > F.lit(target_rows)).select("user_id"))


def heavy_users(frames: list[DataFrame], target_rows: int, coarse_seconds: int) -> DataFrame:
    """Users with more than ``target_rows`` rows over ``frames``, their bucket width in seconds and its parts.

    Each frame needs ``user_id`` and ``span``, a label of the ten minutes that a
    row falls in.  The width follows the user's busiest ten minutes and lies in
    ``[1, coarse_seconds]``.  Users with more than ``target_rows`` rows in ten
    minutes have buckets of that length, each in as many parts as the rows need.
    """
    counts = [f.groupBy("user_id", "span").agg(F.count(F.lit(1)).alias("_rows"))
              .groupBy("user_id").agg(F.sum("_rows").alias("_rows"), F.max("_rows").alias("_peak")) for f in frames]
    stats = (reduce(DataFrame.unionByName, counts).groupBy("user_id")
             .agg(F.sum("_rows").alias("_rows"), F.sum("_peak").alias("_peak"))
             .where(F.col("_rows") > F.lit(target_rows)))
    width = F.greatest(F.lit(SPAN_SECONDS), F.floor(F.lit(SPAN_SECONDS * target_rows) / F.col("_peak")))
    return stats.select("user_id", F.least(F.lit(coarse_seconds), width).cast("long").alias(BUCKET_SIZE),
                        F.ceil(F.col("_peak") / max(1, target_rows)).cast("long").alias(PARTS))


def with_span(df: DataFrame, time: str) -> DataFrame:
    """``user_id`` and the ten minutes of a time, given as ``yyyy-MM-dd HH:mm:ss`` text or as seconds."""
    text = df.schema[time].dataType.simpleString() == "string"
    span = F.substring(time, 1, len("yyyy-MM-dd HH:m")) if text else F.floor(F.col(time) / SPAN_SECONDS)
    return df.select("user_id", span.alias("span"))


def with_bucket_size(df: DataFrame, heavy: DataFrame, coarse_seconds: int) -> DataFrame:
    """Attach each row's bucket width and parts: those of its heavy user, else ``coarse_seconds`` and 1."""
    return (df.join(heavy, "user_id", "left")
            .withColumn(BUCKET_SIZE, F.coalesce(F.col(BUCKET_SIZE), F.lit(coarse_seconds).cast("long")))
            .withColumn(PARTS, F.coalesce(F.col(PARTS), F.lit(1).cast("long"))))


def point_bucket(time_col: Column) -> Column:
    """Bucket of a point in time; unknown times go to ``NULL_BUCKET``."""
    return F.coalesce(F.floor(time_col / F.col(BUCKET_SIZE)).cast("long"), F.lit(NULL_BUCKET))


def ordered_bucket(time_col: Column, page_type: Column | None = None, page_id: Column | None = None) -> Column:
    """Bucket that rises with time and, where given, with the page within a second; unknown times come first.

    Users whose bursts need several parts get a bucket for each second and group
    of pages, all others the buckets of ``point_bucket``.
    """
    cut = F.lit(0) if page_type is None else F.greatest(F.lit(0), F.least(F.lit(7), page_type)) * 128 + F.least(
        F.lit(127), F.coalesce(F.ascii(page_id), F.lit(0)))
    second = F.coalesce(time_col.cast("long") * PAGE_CUTS, F.lit(NULL_BUCKET))
    return F.when(F.col(PARTS) > 1, second + F.coalesce(cut, F.lit(0))).otherwise(point_bucket(time_col))


def interval_buckets(lo: Column, hi_exclusive: Column) -> Column:
    """Array of every bucket that ``[lo, hi_exclusive)`` touches; empty for an empty interval."""
    first = F.floor(lo / F.col(BUCKET_SIZE)).cast("long")
    last = F.floor((hi_exclusive - 1) / F.col(BUCKET_SIZE)).cast("long")
    return F.when(hi_exclusive > lo, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def with_previous(rows: DataFrame, key: str, bucket: str, order: list[Column], value: Column, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the row before in the ``order`` of the row's ``key``, NULL for the first.

    ``value`` is never NULL itself, and ``bucket`` rises with ``order``.  ``lag``
    runs inside each (key, bucket); a bucket's first row takes the last value
    of the bucket before from a summary with one row per bucket.  Where
    ``order`` names all columns of ``rows``, summary and rows share one shuffle.
    """
    in_bucket = Window.partitionBy(key, bucket).orderBy(*order)
    near = (rows.repartition(key, bucket)
            .withColumn("_near", F.lag(value).over(in_bucket))
            .withColumn("_last", F.lead(F.lit(1)).over(in_bucket).isNull()))
    far = near.where("_last").select(
        key, bucket, F.lag(value).over(Window.partitionBy(key).orderBy(bucket)).alias("_far"))
    return (near.join(far, [key, bucket], "inner")
            .withColumn(name, F.coalesce("_near", "_far")).drop("_near", "_last", "_far"))
