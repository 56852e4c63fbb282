"""Reload removal: drop a view of the same page as the visitor's previous view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.operators.skew import ordered_bucket, with_bucket_size, with_previous

VIEW_COLUMNS = ["user_id", "access_time", "request", "page_type", "page_id"]


def view_order() -> list:
    """A user's time order: unknown times first, then page key and request so that
    same-second views have a defined order."""
    return [F.col("access_time").asc_nulls_first(), F.col("page_type").asc(),
            F.col("page_id").asc(), F.col("request").asc()]


def drop_reloads(views: DataFrame, heavy: DataFrame, coarse_seconds: int = 86_400) -> DataFrame:
    """Drop every view whose page key equals the key of the same user's previous view.

    There is no time limit and visits do not matter: ``A, B, A`` keeps three
    views, ``A, A`` a day apart keeps one.  The result depends only on the
    rows, not on their input order.

    Plan: instead of one window over each user (a crawler would end up in a
    single task), the user's time line is cut into buckets (see
    ``operators.skew``), and the views are shuffled once, by user and bucket.
    """
    v = (with_bucket_size(views.select(*VIEW_COLUMNS), heavy, coarse_seconds)
         .select(*VIEW_COLUMNS, ordered_bucket(F.col("access_time"), F.col("page_type"), F.col("page_id")).alias("_b")))
    page = F.struct("page_type", "page_id")
    return (with_previous(v, "user_id", "_b", view_order(), page, "_prev")
            .where(F.col("_prev").isNull() | (F.col("_prev") != page))
            .select(*VIEW_COLUMNS))
