"""Interval joins: place views and clicks inside the visits of the same visitor.

A visit covers ``[visit_start_time, visit_start_time + visit_duration)``;
page views may also fall up to ``lead`` seconds before the start, to allow
for clock skew between the logs.  The join is an equi-join on the visitor and
a time bucket with the interval as a residual condition: each event sits in
exactly one bucket, each visit is repeated for every bucket it touches, so
every (visit, event) pair is produced exactly once.  Heavy visitors get fine
buckets, and a burst's events are dealt to several parts of their bucket, each
with a copy of the visits, which bounds the rows any one join task compares.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pageworth.operators.skew import BUCKET_SIZE, PARTS, interval_buckets, point_bucket, with_bucket_size

TIMELINE_COLUMNS = ["visit_id", "visit_start_time", "visit_duration", "user_id", "event",
                    "event_time", "price", "request", "page_type", "page_id"]
EVENT_COLUMNS = ["user_id", "event", "event_time", "price", "request", "page_type", "page_id", "lead"]

ACCESS = "access"
CPA_CLICK = "cpa click"
CPC_CLICK = "cpc click"


def page_view_events(views: DataFrame, lead_seconds: int = 60) -> DataFrame:
    """Deduplicated views as timeline events: tag ``access``, price 0.0, the given lead."""
    return views.select(
        "user_id", F.lit(ACCESS).alias("event"), F.col("access_time").alias("event_time"),
        F.lit(0.0).alias("price"), "request", "page_type", "page_id",
        F.lit(int(lead_seconds)).alias("lead"))


def click_events(clicks: DataFrame, label: str) -> DataFrame:
    """Priced clicks as timeline events: no request or page, no lead."""
    return clicks.select(
        "user_id", F.lit(label).alias("event"), F.col("click_time").alias("event_time"),
        F.col("price").cast("double").alias("price"),
        F.lit(None).cast("string").alias("request"), F.lit(None).cast("int").alias("page_type"),
        F.lit(None).cast("string").alias("page_id"), F.lit(0).alias("lead"))


def union_events(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [f.select(*EVENT_COLUMNS) for f in frames])


def _bucketed(visits: DataFrame, events: DataFrame, heavy: DataFrame, max_lead: int,
              coarse_seconds: int) -> tuple[DataFrame, DataFrame]:
    vis = with_bucket_size(visits, heavy, coarse_seconds)
    start, duration = F.col("visit_start_time"), F.col("visit_duration")
    vis = vis.withColumn("_b", F.explode(interval_buckets(start - F.lit(int(max_lead)), start + duration)))
    vis = vis.withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col(PARTS) - 1)))
    ev = (with_bucket_size(events, heavy, coarse_seconds)
          .where(F.col("event_time").isNotNull())
          .withColumn("_b", point_bucket(F.col("event_time")))
          .withColumn("_part", F.when(F.col(PARTS) > 1, F.pmod(F.xxhash64(*events.columns), F.col(PARTS))).otherwise(0)))
    return vis.drop(BUCKET_SIZE, PARTS), ev.drop(BUCKET_SIZE, PARTS)


def _inside() -> Column:
    start, duration, t = F.col("visit_start_time"), F.col("visit_duration"), F.col("event_time")
    return (start - F.col("lead") <= t) & (t < start + duration)


def attach_events(visits: DataFrame, events: DataFrame, heavy: DataFrame, max_lead: int,
                  coarse_seconds: int = 86_400, columns: tuple[str, ...] = (*TIMELINE_COLUMNS, "visit_day")) -> DataFrame:
    """Every (visit, event) pair of one user with the event inside the visit (allowing its lead).

    ``events`` carries a per-row ``lead``; ``max_lead`` must be at least the
    largest one.  Output: ``columns`` of either side, by default the timeline columns plus ``visit_day``.
    """
    vis, ev = _bucketed(visits, events, heavy, max_lead, coarse_seconds)
    return (vis.join(ev, ["user_id", "_b", "_part"], "inner")
            .where(_inside())
            .select(*columns))


def events_outside_visits(visits: DataFrame, events: DataFrame, heavy: DataFrame, max_lead: int,
                          coarse_seconds: int = 86_400) -> DataFrame:
    """Events that fall in no visit of their user, with all of the events' columns.

    A left anti-join over the same buckets as ``attach_events``; an event with
    an unknown time falls in no visit.
    """
    vis, ev = _bucketed(visits, events, heavy, max_lead, coarse_seconds)
    cond = ((F.col("e.user_id") == F.col("v.user_id")) & (F.col("e._b") == F.col("v._b")) & (F.col("e._part") == F.col("v._part"))
            & (F.col("v.visit_start_time") - F.col("e.lead") <= F.col("e.event_time"))
            & (F.col("e.event_time") < F.col("v.visit_start_time") + F.col("v.visit_duration")))
    timed = ev.alias("e").join(vis.alias("v"), cond, "left_anti").drop("_b", "_part")
    untimed = events.where(F.col("event_time").isNull())
    return timed.unionByName(untimed)


def viewed_visit_ids(timeline: DataFrame) -> DataFrame:
    """Distinct ids of visits with at least one attached page view."""
    return timeline.where(F.col("event") == ACCESS).select("visit_id").distinct()


def visits_with_page_views(timeline: DataFrame) -> DataFrame:
    """Every timeline row (clicks included) of the visits that have a page view; a semi-join on the ids."""
    return timeline.join(viewed_visit_ids(timeline), "visit_id", "left_semi").select(*TIMELINE_COLUMNS)


def order_timeline(timeline: DataFrame) -> DataFrame:
    """One global listing by visit start, visit id and event time (a range-partitioned sort).

    Rows of the same second are further ordered by event, page and price, so
    the listing is the same on every run.
    """
    return timeline.orderBy("visit_start_time", "visit_id", "event_time", "event", "page_type", "page_id",
                            "request", "price")
