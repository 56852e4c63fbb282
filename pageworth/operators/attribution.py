"""Attribution: credit every page view with the click revenue that follows it in its visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pageworth.operators.attach import ACCESS
from pageworth.operators.skew import ordered_bucket, with_bucket_size, with_previous

PAGE_KEY = ["page_type", "page_id"]


def _add_nullable(a: Column, b: Column) -> Column:
    """a + b where NULL means "no priced rows": NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))


def running_sums(timeline: DataFrame, heavy: DataFrame, coarse_seconds: int, sums: dict[str, Column],
                 upwards: bool = False) -> DataFrame:
    """Add, per timeline row, sums over the rows of its visit at or after its second; ``upwards``: at or before.

    Rows of the same second count.  NULL values add nothing; a sum is NULL
    only when every value it covers is NULL.

    Plan: a visit's rows are cut into time chunks (one per day for ordinary
    visitors, finer for heavy ones, a second in a burst).  A running sum runs inside each (visit,
    chunk), and the totals of the chunks beyond, from a summary with one row per
    chunk, are added on.  No window ever holds a whole hot visit.  The timeline
    is read twice, so give it stored.
    """
    base = timeline.columns
    t = with_bucket_size(timeline, heavy, coarse_seconds).select(
        *base, ordered_bucket(F.col("event_time")).alias("_c"), *[v.cast("double").alias("_v_" + n) for n, v in sums.items()])

    def along(column: str) -> Column:
        return F.col(column).asc() if upwards else F.col(column).desc()

    in_chunk = (Window.partitionBy("visit_id", "_c").orderBy(along("event_time"))
                .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    beyond = Window.partitionBy("visit_id").orderBy(along("_c")).rowsBetween(Window.unboundedPreceding, -1)
    totals = (t.groupBy("visit_id", "_c").agg(*[F.sum("_v_" + n).alias("_tot_" + n) for n in sums])
              .select("visit_id", "_c", *[F.sum("_tot_" + n).over(beyond).alias("_far_" + n) for n in sums]))
    near = t.repartition("visit_id", "_c").select(*base, "_c", *[F.sum("_v_" + n).over(in_chunk).alias("_near_" + n) for n in sums])
    return (near.join(totals, ["visit_id", "_c"], "inner")
            .select(*base, *[_add_nullable(F.col("_near_" + n), F.col("_far_" + n)).alias(n) for n in sums]))


def downstream_revenue(timeline: DataFrame, heavy: DataFrame, coarse_seconds: int = 86_400,
                       sums: dict[str, Column] | None = None) -> DataFrame:
    """Add, per timeline row, the sum of a value over the rows of its visit at or after its second.

    By default the value is ``price`` and the result column ``pre_cpm``: all
    click revenue from that second to the end of the visit.  A click in the
    same second as a view is credited to the view.
    """
    return running_sums(timeline, heavy, coarse_seconds, sums or {"pre_cpm": F.col("price")})


def divided_revenue(timeline: DataFrame, heavy: DataFrame, coarse_seconds: int = 86_400) -> DataFrame:
    """Revenue per page with each click's price shared equally among the views of its visit up to its second.

    A running count gives each click its number of views, and a view collects
    the shares of the clicks that follow it.  Clicks without a view before them
    give nothing.  Returns page_type, page_id, views, visits and revenue.
    """
    viewed = F.col("event") == ACCESS
    counted = running_sums(timeline, heavy, coarse_seconds, {"_views": F.when(viewed, 1).otherwise(0)}, upwards=True)
    share = F.when(~viewed & (F.col("_views") > 0), F.coalesce("price", F.lit(0.0)) / F.col("_views")).otherwise(0.0)
    shared = running_sums(counted, heavy, coarse_seconds, {"_revenue": share})
    return (shared.where(viewed).groupBy("visit_id", *PAGE_KEY)
            .agg(F.count("*").alias("views"), F.sum("_revenue").alias("revenue"))
            .groupBy(*PAGE_KEY).agg(F.sum("views").alias("views"), F.count("*").alias("visits"),
                                    F.sum("revenue").alias("revenue")))


def page_transitions(scored: DataFrame, heavy: DataFrame, coarse_seconds: int = 86_400) -> DataFrame:
    """Steps from one page to the next within visits, valued by the revenue that follows the arrival.

    ``scored`` holds timeline rows with ``pre_cpm``.  Views of the same second
    follow each other by page and request; clicks in between do not break a
    step.  Returns from_type, from_id, to_type, to_id, steps, n (visits with
    such a step) and cpm (mean over these visits of the visit's mean step value).
    """
    columns = ["visit_id", "event_time", *PAGE_KEY, "request", "pre_cpm"]
    views = (with_bucket_size(scored.where(F.col("event") == ACCESS).select("user_id", *columns), heavy, coarse_seconds)
             .select(*columns, ordered_bucket(F.col("event_time"), F.col("page_type"), F.col("page_id")).alias("_b")))
    steps = with_previous(views, "visit_id", "_b", [F.col(c) for c in columns[1:]], F.struct(*PAGE_KEY), "_from")
    step = ["from_type", "from_id", "to_type", "to_id"]
    return (steps.where(F.col("_from").isNotNull())
            .select("visit_id", F.col("_from.page_type").alias("from_type"), F.col("_from.page_id").alias("from_id"),
                    F.col("page_type").alias("to_type"), F.col("page_id").alias("to_id"), "pre_cpm")
            .groupBy("visit_id", *step).agg(F.count("*").alias("steps"), F.avg("pre_cpm").alias("value"))
            .groupBy(*step).agg(F.sum("steps").alias("steps"), F.count("*").alias("n"), F.avg("value").alias("cpm")))


def single_visitor_influence(values: DataFrame) -> DataFrame:
    """How far each page's mean value moves when all visits of any one visitor are left out.

    ``values`` holds user_id, page key and cpm_visit.  Returns cpm, n, visitors
    and the smallest and largest remaining mean, NULL for a single visitor.
    """
    visitors = values.groupBy(*PAGE_KEY, "user_id").agg(F.sum("cpm_visit").alias("value"), F.count("*").alias("visits"))
    pages = visitors.groupBy(*PAGE_KEY).agg(
        F.sum("value").alias("_value"), F.sum("visits").alias("n"), F.count("*").alias("visitors"))
    # the guard keeps a page's only visitor from dividing by zero
    rest = F.when(F.col("visitors") > 1, (F.col("_value") - F.col("value")) / F.nullif(F.col("n") - F.col("visits"), F.lit(0)))
    moved = visitors.join(pages, PAGE_KEY).groupBy(*PAGE_KEY).agg(
        F.first("_value").alias("_value"), F.first("n").alias("n"), F.first("visitors").alias("visitors"),
        F.min(rest).alias("cpm_low"), F.max(rest).alias("cpm_high"))
    return moved.select(*PAGE_KEY, (F.col("_value") / F.col("n")).alias("cpm"), "n", "visitors", "cpm_low", "cpm_high")


def visit_page_value(scored: DataFrame, value_col: str = "pre_cpm", out_col: str = "cpm_visit",
                     extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean downstream revenue of each page's views within each visit.

    Only page-view rows count, and they are selected after the running sums,
    so clicks have already been credited.  One row per (visit, page).
    """
    return (scored.where(F.col("event") == ACCESS)
            .groupBy("visit_id", *PAGE_KEY, *extra_keys)
            .agg(F.avg(value_col).alias(out_col)))


def page_value_stats(values: DataFrame, value_col: str = "cpm_visit", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Per page: unweighted mean over visits (``cpm``), visit count ``n`` and sample deviation ``sd``.

    Zero-value visits count; ``sd`` is NULL for a single visit.  A plain
    aggregate, so Spark combines partial sums map-side before the shuffle and
    a hot page costs no more than any other.
    """
    return (values.groupBy(*extra_keys, *PAGE_KEY)
            .agg(F.avg(value_col).alias("cpm"),
                 F.count(F.lit(1)).alias("n"),
                 F.stddev_samp(value_col).alias("sd")))


def page_value_samples(values: DataFrame) -> DataFrame:
    """Per page, all of its visit values in ascending order (duplicates kept)."""
    return values.groupBy(*PAGE_KEY).agg(F.sort_array(F.collect_list("cpm_visit")).alias("cpms"))


def monetized_visit_counts(values: DataFrame) -> DataFrame:
    """Per page: visits ``n`` and visits with a value above 0 ``n_gtz``."""
    return values.groupBy(*PAGE_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cpm_visit") > 0).alias("n_gtz"))


def supported_pages(stats: DataFrame, min_visits: int = 1000) -> DataFrame:
    """Pages with a positive mean and more than ``min_visits`` visits (both strict)."""
    return stats.where((F.col("cpm") > 0) & (F.col("n") > F.lit(int(min_visits))))
