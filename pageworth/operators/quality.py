"""Data checks around the page-value job: what it rejects, what it cannot see, and load health."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.functions.pages import with_page
from pageworth.functions.urls import request_path
from pageworth.operators.cleaning import known


def access_rejections(log: DataFrame, ok_status: str = "200") -> DataFrame:
    """Access rows the job drops, each with the first reason: status, no_user, no_page."""
    cols = ["day", "eventtime", "request", "user_id", "status"]
    reason = (F.when(~F.coalesce(F.col("status") == F.lit(ok_status), F.lit(False)), F.lit("status"))
              .when(~known(F.col("user_id")), F.lit("no_user"))
              .when(F.col("page_type").isNull(), F.lit("no_page")))
    return (with_page(log, request_path(F.col("request")), cols)
            .select(*cols, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def click_rejections(cpa: DataFrame, cpc: DataFrame) -> DataFrame:
    """CPA and CPC rows the job drops, with the first reason: fraud, staff, not_cart (CPA), no_cookie."""
    def tagged(df: DataFrame, kind: str, cart_check: bool) -> DataFrame:
        reason = (F.when(F.coalesce(F.col("filter"), F.lit(0)) != 0, F.lit("fraud"))
                  .when(F.coalesce(F.col("state"), F.lit(-1)) != 1, F.lit("staff")))
        if cart_check:
            reason = reason.when(F.coalesce(F.col("type_id"), F.lit(0)) != 0, F.lit("not_cart"))
        reason = reason.when(~known(F.col("cookie")), F.lit("no_cookie"))
        return df.select(F.lit(kind).alias("kind"), "day", "eventtime", "cookie", reason.alias("reason"))
    both = tagged(cpa, "cpa", True).unionByName(tagged(cpc, "cpc", False))
    return both.where(F.col("reason").isNotNull())


def log_day_profile(logs: dict[str, DataFrame]) -> DataFrame:
    """Per log and day: rows, late rows (eventtime date is not the day) and repeated rows.

    Rows are equal when their 128-bit fingerprints are, which cover every column
    and tell null from a value.  So only day, fingerprint and counts are shuffled,
    whatever the length of the rows.
    """
    parts = []
    for name, df in logs.items():
        content = [part for c in df.columns for part in (F.col(c).isNull(), F.col(c))]
        event_day = F.try_to_date(F.substring(F.col("eventtime"), 1, 10), "yyyy-MM-dd")
        late = ~F.coalesce(event_day == F.col("day"), F.lit(False))
        distinct = (df.select("day", late.cast("int").alias("_late"), F.xxhash64(F.lit(1), *content).alias("_print1"),
                              F.xxhash64(F.lit(2), *content).alias("_print2"))
                    .groupBy("day", "_print1", "_print2")
                    .agg(F.count(F.lit(1)).alias("_copies"), F.sum("_late").alias("_late")))
        parts.append(distinct.groupBy("day").agg(
            F.sum("_copies").alias("rows"),
            F.sum("_late").alias("late_rows"),
            (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"))
            .select(F.lit(name).alias("log"), "day", "rows", "late_rows", "repeated_rows"))
    return reduce(DataFrame.unionByName, parts).select(
        "log", "day", F.col("rows").cast("bigint"), F.col("late_rows").cast("bigint"),
        F.col("repeated_rows").cast("bigint"))


def unclassified_paths(views: DataFrame) -> DataFrame:
    """Paths of successful views that no page rule recognises: views and distinct users per path."""
    return (with_page(views, request_path(F.col("request")), ["user_id"])
            .where(F.col("page_type").isNull())
            .withColumnRenamed("_path", "path")
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("views"), F.countDistinct("user_id").alias("users")))


def reload_rates(classified: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Per page type: classified views, views kept by reload removal and the dropped share."""
    views = classified.groupBy("page_type").agg(F.count(F.lit(1)).alias("views"))
    kept = deduplicated.groupBy("page_type").agg(F.count(F.lit(1)).alias("kept"))
    return (views.join(kept, "page_type", "left")
            .select("page_type", "views", F.coalesce(F.col("kept"), F.lit(0)).cast("bigint").alias("kept"))
            .withColumn("reload_share", F.lit(1.0) - F.col("kept") / F.col("views")))


def daily_click_revenue(priced: DataFrame) -> DataFrame:
    """Per kind and day: priced clicks and their revenue (NULL prices ignored, 0.0 if all NULL)."""
    return priced.groupBy("kind", "day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
