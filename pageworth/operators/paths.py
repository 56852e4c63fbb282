"""Page paths that many visits follow before a click: sequential patterns, grown by one page at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.operators.attach import ACCESS
from pageworth.session import stored


def paths_before_clicks(timeline: DataFrame, min_share: float = 0.01, min_visits: int = 2) -> DataFrame:
    """Paths of two or more pages that visits follow up to a click, and how often such visits click.

    A visit follows a path when it views these pages in this order, with or
    without others between; a page may recur.  ``click_visits`` have seen the
    whole path at or before one of their clicks (the same second counts).  Paths are kept when these are at
    least ``min_visits`` and ``min_share`` of all visits with a click at or after a view.

    Whether a visit follows a longer path depends only on where the shorter one
    first ends in it, so one row for each visit and path is carried from length to length.  Leaving out a page never
    lowers ``click_visits``, so only paths that are frequent themselves grow on.

    Visits that overlap share views: where enough of them share n views, all the
    2^n paths through these are frequent, and all are returned.  A higher ``min_share`` is the remedy.

    ``timeline`` is read twice, so give it stored.  Returns path (pages as
    page_type/page_id), click_visits, visits and click_share.
    """
    clicks = timeline.where(F.col("event") != ACCESS).groupBy("visit_id").agg(F.max("event_time").alias("last_click"))
    place = F.struct("event_time", "page_type", "page_id", "request")
    # a page has at most a few views in each second of a visit, so the places of one page in one visit are a short list
    seen = stored(timeline.where(F.col("event") == ACCESS)
                  .groupBy("visit_id", F.concat_ws("/", "page_type", "page_id").alias("page"))
                  .agg(F.array_sort(F.collect_set(place)).alias("places")).join(clicks, "visit_id", "left"), "seen-pages")
    in_time = F.col("end.event_time") <= F.col("last_click")
    ends = seen.select("visit_id", "last_click", F.array("page").alias("path"), F.col("places")[0].alias("end"))
    clicked = ends.where(in_time).select("visit_id").distinct().count()

    def frequent(ends: DataFrame) -> DataFrame:
        counts = ends.groupBy("path").agg(F.count_if(in_time).alias("click_visits"), F.count("*").alias("visits"))
        return stored(counts.where((F.col("click_visits") >= min_visits) & (F.col("click_visits") / F.lit(clicked) >= min_share)), "paths")

    found = frequent(ends)
    result = found.limit(0)
    pages = seen.join(found.select(F.col("path")[0].alias("page")), "page", "left_semi").drop("last_click")
    while not found.isEmpty():
        later = F.get(F.filter("places", lambda p: p > F.col("end")), F.lit(0))
        grown = (ends.join(found, "path", "left_semi").join(pages, "visit_id")
                 .select("visit_id", "last_click", F.concat("path", F.array("page")).alias("path"), later.alias("end")))
        ends = stored(grown.where("end is not null"), "path-ends")
        found = frequent(ends)
        result = result.unionByName(found)
    return result.withColumn("click_share", F.col("click_visits") / F.col("visits"))
