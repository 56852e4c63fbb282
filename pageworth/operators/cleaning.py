"""Source cleaning: successful page views, priced clicks and visits.

All of these are narrow (map-side) transformations: filters and projections
that Catalyst pushes into the scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.functions.pages import with_page
from pageworth.functions.times import local_time_to_epoch
from pageworth.functions.urls import request_path


def known(col: Column) -> Column:
    """Neither NULL nor the empty string (a string of blanks is known)."""
    return col.isNotNull() & (col != "")


def clean_page_views(log: DataFrame, ok_status: str = "200") -> DataFrame:
    """Successful requests with a known visitor: ``status`` equals ``ok_status`` exactly."""
    return (log.where((F.col("status") == F.lit(ok_status)) & known(F.col("user_id")))
            .select("day", "eventtime", "request", "user_id"))


def classify_views(views: DataFrame, tz: str = "Europe/Moscow") -> DataFrame:
    """Tag views with ``page_type``/``page_id`` by the page rules; unmatched rows are dropped.

    Output columns: user_id, access_time (UTC epoch seconds), request, page_type, page_id.
    """
    timed = views.select("user_id", local_time_to_epoch(F.col("eventtime"), tz).alias("access_time"), "request")
    return (with_page(timed, request_path(F.col("request")), ["user_id", "access_time", "request"])
            .where(F.col("page_type").isNotNull())
            .select("user_id", "access_time", "request", "page_type", "page_id"))


def select_page(views: DataFrame, page_id: str) -> DataFrame:
    """Drill-down: views of one page id, of any page type, compared as text."""
    return views.where(F.col("page_id") == F.lit(page_id))


def _clean_click(filter_col: Column, state_col: Column, cookie: Column) -> Column:
    # not fraud (filter NULL or 0), an ordinary visitor (state exactly 1), a known cookie
    return (F.coalesce(filter_col, F.lit(0)) == 0) & (F.coalesce(state_col, F.lit(-1)) == 1) & known(cookie)


def cpa_click_revenue(clicks: DataFrame, coefficient: float = 0.05, tz: str = "Europe/Moscow") -> DataFrame:
    """Clean add-to-cart actions priced at ``offer_price * fee * coefficient``.

    Keeps rows that are not fraud, not staff, add-to-cart (``type_id`` NULL or 0)
    and carry a cookie.  Output: day, user_id, click_time, price.
    """
    keep = (_clean_click(F.col("filter"), F.col("state"), F.col("cookie"))
            & (F.coalesce(F.col("type_id"), F.lit(0)) == 0))
    return clicks.where(keep).select(
        "day",
        F.col("cookie").alias("user_id"),
        local_time_to_epoch(F.col("eventtime"), tz).alias("click_time"),
        (F.col("offer_price") * F.col("fee") * F.lit(float(coefficient))).alias("price"))


def cpc_click_revenue(clicks: DataFrame, rate: float = 30.0, divisor: float = 100.0,
                      tz: str = "Europe/Moscow") -> DataFrame:
    """Clean paid clicks priced at ``price * rate / divisor`` (no action-type filter)."""
    keep = _clean_click(F.col("filter"), F.col("state"), F.col("cookie"))
    return clicks.where(keep).select(
        "day",
        F.col("cookie").alias("user_id"),
        local_time_to_epoch(F.col("eventtime"), tz).alias("click_time"),
        (F.col("price") * F.lit(float(rate)) / F.lit(float(divisor))).alias("price"))


def clean_visits(visits: DataFrame) -> DataFrame:
    """Visits with a known visitor.

    Output: visit_id, user_id, visit_start_time, visit_duration and visit_day
    (the visit's partition day, kept for per-day reports).  A visit covers the
    event times ``visit_start_time <= t < visit_start_time + visit_duration``.
    """
    return visits.where(known(F.col("user_id"))).select(
        "visit_id", "user_id",
        F.col("utc_start_time").alias("visit_start_time"),
        F.col("duration").alias("visit_duration"),
        F.col("day").alias("visit_day"))
