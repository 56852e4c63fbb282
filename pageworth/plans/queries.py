"""Named queries over a folder of shop logs.

Each function takes a ``SparkSession`` and the folder holding the tables
(``access_log``, ``cpa_clicks``, ``cpc_clicks``, ``visits``, ``stat_lines``,
``list_lines``, ``page_stats``, one ``<name>.parquet`` each) and returns a
lazy ``DataFrame``.  Keyword arguments expose each query's parameters with
the job's defaults.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pageworth.config import DEFAULT, PageValueConfig
from pageworth.functions.times import local_time_to_epoch
from pageworth.functions.urls import request_path
from pageworth.operators import attach as att
from pageworth.operators import attribution as attr
from pageworth.operators import quality, sketches
from pageworth.operators.bootstrap import bootstrap_sample_table, percentile_interval
from pageworth.operators.precision import precision_pvalues as add_pvalues
from pageworth.operators.precision import reliable_pages as keep_reliable
from pageworth.plans.pipeline import PageValuePipeline, table_path
from pageworth.session import stored
from pageworth.sources.logs import read_page_stats, read_table
from pageworth.sources.text import parse_list_lines, parse_sample_lines, read_lines, sample_sizes

PAGE_KEY = attr.PAGE_KEY
TIMELINE = att.TIMELINE_COLUMNS
AUDIT_DAY = "2016-11-20"


def _pipe(spark: SparkSession, root: str, config: PageValueConfig | None = None, **changes) -> PageValuePipeline:
    config = (config or DEFAULT).but(**changes) if changes else (config or DEFAULT)
    return PageValuePipeline(spark, root, config)


# --- sources and cleaning -----------------------------------------------------------

def access_views(spark: SparkSession, root: str, start: str = DEFAULT.start, end: str = DEFAULT.end) -> DataFrame:
    """Successful page requests with a known visitor over a day window."""
    return _pipe(spark, root, start=start, end=end).access_views


def request_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct request text of the access log with its URL path."""
    log = read_table(spark, table_path(root, "access_log"), "access_log")
    return (log.select("request").where(F.col("request").isNotNull()).distinct()
            .select("request", request_path(F.col("request")).alias("path")))


def event_times_utc(spark: SparkSession, root: str, tz: str = DEFAULT.source_tz) -> DataFrame:
    """Every distinct event time text of the three event logs with its UTC epoch seconds."""
    texts = reduce(DataFrame.unionByName, [
        read_table(spark, table_path(root, name), name).select("eventtime")
        for name in ("access_log", "cpc_clicks", "cpa_clicks")])
    return (texts.where(F.col("eventtime").isNotNull()).distinct()
            .select("eventtime", local_time_to_epoch(F.col("eventtime"), tz).alias("utc_seconds")))


def classified_views(spark: SparkSession, root: str) -> DataFrame:
    """Successful views tagged with page type and id; unrecognised requests dropped."""
    return _pipe(spark, root).classified


def deduplicated_views(spark: SparkSession, root: str) -> DataFrame:
    """Classified views without reloads (same page as the visitor's previous view)."""
    return _pipe(spark, root).deduplicated


def cpa_click_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Priced, clean add-to-cart actions."""
    return _pipe(spark, root).cpa


def cpc_click_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Priced, clean paid clicks."""
    return _pipe(spark, root).cpc


def clean_visits(spark: SparkSession, root: str) -> DataFrame:
    """Visits with a known visitor over the visit window."""
    return _pipe(spark, root).visits.select("visit_id", "user_id", "visit_start_time", "visit_duration")


def most_viewed_page_id(spark: SparkSession, root: str, day: str = AUDIT_DAY) -> str | None:
    """The page id with the most classified views on ``day`` (ties: smallest id); a default drill-down target."""
    views = PageValuePipeline(spark, root, DEFAULT.single_day(day)).classified
    row = (views.groupBy("page_id").agg(F.count(F.lit(1)).alias("views"))
           .orderBy(F.col("views").desc(), F.col("page_id").asc()).limit(1).collect())
    return row[0]["page_id"] if row else None


def page_id_views(spark: SparkSession, root: str, page_id: str | None = None,
                  start: str = AUDIT_DAY, end: str = AUDIT_DAY) -> DataFrame:
    """Classified views of one page id, of any type, before reload removal."""
    if page_id is None:
        page_id = most_viewed_page_id(spark, root, start)
    p = PageValuePipeline(spark, root, DEFAULT.but(start=start, end=end), page_id=page_id)
    return p.classified if page_id is not None else p.classified.limit(0)


# --- timeline -------------------------------------------------------------------------

def attach_cpa_clicks(spark: SparkSession, root: str) -> DataFrame:
    """CPA clicks inside the visits of the same visitor."""
    p = _pipe(spark, root)
    return p.attach(p.cpa_events, 0, "cpa").select(*TIMELINE[:7])


def attach_cpc_clicks(spark: SparkSession, root: str) -> DataFrame:
    """CPC clicks inside the visits of the same visitor."""
    p = _pipe(spark, root)
    return p.attach(p.cpc_events, 0, "cpc").select(*TIMELINE[:7])


def attach_page_views(spark: SparkSession, root: str, lead: int = DEFAULT.lead_seconds) -> DataFrame:
    """Deduplicated views inside visits of the same visitor, allowing a logging lead."""
    p = _pipe(spark, root)
    return p.attach(p.view_events(lead), lead, "access_views").select(*TIMELINE)


def visit_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Views, CPA clicks and CPC clicks of every visit in one table."""
    return _pipe(spark, root).timeline.select(*TIMELINE)


def ordered_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The visit timeline in ascending order of visit start, visit id and event time."""
    return att.order_timeline(visit_timeline(spark, root))


def _viewed_ids(timeline: DataFrame) -> DataFrame:
    return att.viewed_visit_ids(timeline)


def viewed_visit_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of visits with at least one attached page view."""
    return _viewed_ids(_pipe(spark, root).timeline)


def _with_page_views(timeline: DataFrame) -> DataFrame:
    return att.visits_with_page_views(timeline)


def visits_with_page_views(spark: SparkSession, root: str) -> DataFrame:
    """All timeline events of the visits that contain a page view."""
    return _with_page_views(stored(_pipe(spark, root).timeline, "timeline"))


def downstream_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each timeline row with the click revenue from its second to the end of its visit."""
    p = _pipe(spark, root)
    return p.score(stored(p.timeline, "timeline")).select(*TIMELINE, "pre_cpm")


def page_audit(spark: SparkSession, root: str, day: str = AUDIT_DAY, page_id: str | None = None) -> DataFrame:
    """Ordered timelines of the visits on one day that saw one page id.

    Every window is the one day, and views are cut to the page id before
    reload removal, so ``A, B, A`` on that page becomes one view.
    """
    if page_id is None:
        page_id = most_viewed_page_id(spark, root, day)
    p = PageValuePipeline(spark, root, DEFAULT.single_day(day), page_id=page_id)
    if page_id is None:  # no classified view that day: nothing to audit
        return p.timeline.select(*TIMELINE).limit(0)
    return att.order_timeline(_with_page_views(stored(p.timeline, "timeline")))


# --- attribution -----------------------------------------------------------------------

def visit_page_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean downstream revenue of each page's views within each visit."""
    return _pipe(spark, root).values.select("visit_id", *PAGE_KEY, "cpm_visit")


def page_value_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per page: mean value per visit, visits and sample standard deviation."""
    return _pipe(spark, root).stats


def page_value_samples(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its visit values in ascending order."""
    return attr.page_value_samples(_pipe(spark, root).values)


def monetized_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: visits and visits in which the page earned anything."""
    return attr.monetized_visit_counts(_pipe(spark, root).values)


def supported_pages(spark: SparkSession, root: str, min_visits: int = DEFAULT.min_visits) -> DataFrame:
    """Page statistics of pages with positive value and more than ``min_visits`` visits."""
    return _pipe(spark, root, min_visits=min_visits).supported


def bootstrap_means(spark: SparkSession, root: str, min_visits: int = DEFAULT.min_visits,
                    seed: int = DEFAULT.seed) -> DataFrame:
    """Replicate means of resamples of every supported page's visit values."""
    return _pipe(spark, root, min_visits=min_visits, seed=seed).replicate_means.select(
        *PAGE_KEY, "replicate", "mean")


def page_value_report(spark: SparkSession, root: str, min_visits: int = DEFAULT.min_visits,
                      seed: int = DEFAULT.seed) -> DataFrame:
    """The main job: per supported page, mean value with a bootstrap median and 95 percent interval."""
    return _pipe(spark, root, min_visits=min_visits, seed=seed).report


def supported_page_precision(spark: SparkSession, root: str, min_visits: int = DEFAULT.min_visits,
                             level: float = 0.05) -> DataFrame:
    """Supported pages with the precision p-value and whether it is below ``level``."""
    s = add_pvalues(_pipe(spark, root, min_visits=min_visits).supported, mean_col="cpm")
    return s.withColumn("reliable", F.col("pvalue") < F.lit(level))


def daily_page_values(spark: SparkSession, root: str) -> DataFrame:
    """Page value statistics per visit day."""
    stats = attr.page_value_stats(_pipe(spark, root).values, extra_keys=("visit_day",))
    return stats.withColumnRenamed("visit_day", "day")


def page_type_values(spark: SparkSession, root: str) -> DataFrame:
    """Value statistics per page type over all visit-page values of the type."""
    return _pipe(spark, root).values.groupBy("page_type").agg(
        F.countDistinct("page_id").alias("pages"),
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("visit_id").alias("visits"),
        F.avg("cpm_visit").alias("cpm"),
        F.stddev_samp("cpm_visit").alias("sd"))


def top_pages_by_value(spark: SparkSession, root: str, min_visits: int = DEFAULT.min_visits,
                       k: int = 10) -> DataFrame:
    """The ``k`` most valuable supported pages of each page type.

    ``row_number() <= k`` lets Spark insert a per-partition group limit
    before the shuffle, so only ``k`` candidates per type and partition move.
    """
    w = Window.partitionBy("page_type").orderBy(F.col("cpm").desc(), F.col("n").desc(), F.col("page_id").asc())
    return (_pipe(spark, root, min_visits=min_visits).supported
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= F.lit(int(k)))
            .select("page_type", F.col("rank").cast("int"), "page_id", "cpm", "n"))


def page_value_by_click_kind(spark: SparkSession, root: str) -> DataFrame:
    """Each page's value split into the CPA part and the CPC part."""
    p = _pipe(spark, root)
    price, event = F.col("price"), F.col("event")
    scored = p.score(p.stored_timeline, {
        "pre_cpa": F.when(event == att.CPA_CLICK, price).otherwise(F.lit(0.0)),
        "pre_cpc": F.when(event == att.CPC_CLICK, price).otherwise(F.lit(0.0)),
    })
    values = (scored.where(event == att.ACCESS).groupBy("visit_id", *PAGE_KEY)
              .agg(F.avg("pre_cpa").alias("v_cpa"), F.avg("pre_cpc").alias("v_cpc")))
    return values.groupBy(*PAGE_KEY).agg(
        F.avg("v_cpa").alias("cpm_cpa"), F.avg("v_cpc").alias("cpm_cpc"), F.count(F.lit(1)).alias("n"))


def lead_sensitivity(spark: SparkSession, root: str, leads: tuple[int, ...] = (0, 30, 60, 120)) -> DataFrame:
    """Page value statistics for several logging leads, from one join and one running sum.

    A view's downstream revenue does not depend on which other views are in
    the timeline (views carry no price), so the timeline is built once with
    the largest lead, and each page of a visit then gets its mean value for every lead at once.
    """
    p = _pipe(spark, root)
    leads = tuple(dict.fromkeys(int(x) for x in leads))
    scored = p.score(stored(p.timeline_with(max(leads), requests=False), "timeline"))
    # a view's own price makes its downstream revenue a number, so NULL means: no view with that lead
    means = [F.avg(F.when(F.col("event_time") >= F.col("visit_start_time") - lead, F.col("pre_cpm"))) for lead in leads]
    values = (scored.where(F.col("event") == att.ACCESS)
              .groupBy("visit_id", *PAGE_KEY).agg(*[m.alias(f"_{i}") for i, m in enumerate(means)])
              .select(*PAGE_KEY, F.explode(F.array(*[
                  F.struct(F.lit(lead).alias("lead"), F.col(f"_{i}").alias("cpm_visit")) for i, lead in enumerate(leads)])).alias("_v"))
              .select(*PAGE_KEY, "_v.*").where(F.col("cpm_visit").isNotNull()))
    return attr.page_value_stats(values, extra_keys=("lead",)).select("lead", *PAGE_KEY, "cpm", "n", "sd")


def window_comparison(spark: SparkSession, root: str,
                      window_a: tuple[str, str] = ("2016-10-31", "2016-11-15"),
                      window_b: tuple[str, str] = ("2016-11-16", "2016-12-02")) -> DataFrame:
    """Page values of two date windows side by side, with the change in value."""
    a = PageValuePipeline(spark, root, DEFAULT.with_window(*window_a)).stats
    b = PageValuePipeline(spark, root, DEFAULT.with_window(*window_b)).stats
    joined = (a.select(*PAGE_KEY, F.col("cpm").alias("cpm_a"), F.col("n").alias("n_a"))
              .join(b.select(*PAGE_KEY, F.col("cpm").alias("cpm_b"), F.col("n").alias("n_b")), PAGE_KEY, "full"))
    return joined.select(*PAGE_KEY, "cpm_a", "n_a", "cpm_b", "n_b", (F.col("cpm_b") - F.col("cpm_a")).alias("delta"))


# --- data checks --------------------------------------------------------------------------

def access_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Access rows in the window that the job rejects, with the first failing reason."""
    return quality.access_rejections(_pipe(spark, root).access_log, DEFAULT.ok_status)


def click_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """CPA and CPC rows in the window that the job rejects, with the first failing reason."""
    p = _pipe(spark, root)
    return quality.click_rejections(p.cpa_log, p.cpc_log)


def log_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per log and day partition: rows, late rows and repeated rows."""
    logs = {name: read_table(spark, table_path(root, name), name)
            for name in ("access_log", "cpc_clicks", "cpa_clicks")}
    return quality.log_day_profile(logs)


def unclassified_paths(spark: SparkSession, root: str) -> DataFrame:
    """Successful request paths that no page rule recognises, with views and users."""
    return quality.unclassified_paths(_pipe(spark, root).access_views)


def reload_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per page type, how many classified views reload removal drops."""
    p = _pipe(spark, root)
    return quality.reload_rates(p.classified, p.deduplicated)


def _priced_clicks(p: PageValuePipeline) -> DataFrame:
    return (p.cpa.withColumn("kind", F.lit("cpa"))
            .unionByName(p.cpc.withColumn("kind", F.lit("cpc"))))


def daily_click_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Priced click revenue per kind and day, before attribution."""
    return quality.daily_click_revenue(_priced_clicks(_pipe(spark, root)))


def unattributed_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Priced clicks in no visit of their user, per kind and day."""
    p = _pipe(spark, root)
    clicks = _priced_clicks(p).select(
        "kind", "day", "user_id", F.col("click_time").alias("event_time"), "price", F.lit(0).alias("lead"))
    outside = att.events_outside_visits(p.visits, clicks, p.heavy, 0, p.config.coarse_bucket_seconds)
    return quality.daily_click_revenue(outside)


def visits_without_views(spark: SparkSession, root: str) -> DataFrame:
    """Clean visits without any attached page view, with their clicks and revenue."""
    p = _pipe(spark, root)
    timeline = p.timeline
    clicks = (timeline.groupBy("visit_id").agg(
        F.count_if(F.col("event") == att.CPA_CLICK).alias("cpa_clicks"),
        F.count_if(F.col("event") == att.CPC_CLICK).alias("cpc_clicks"),
        F.count_if(F.col("event") == att.ACCESS).alias("_views"),
        F.sum(F.when(F.col("event") != att.ACCESS, F.col("price"))).alias("revenue")))
    return (p.visits.select("visit_id", "user_id")
            .join(clicks, "visit_id", "left")
            .where(F.coalesce(F.col("_views"), F.lit(0)) == 0)
            .select("visit_id", "user_id",
                    F.coalesce(F.col("cpa_clicks"), F.lit(0)).cast("bigint").alias("cpa_clicks"),
                    F.coalesce(F.col("cpc_clicks"), F.lit(0)).cast("bigint").alias("cpc_clicks"),
                    F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue")))


def early_view_offsets(spark: SparkSession, root: str, horizon: int = 300) -> DataFrame:
    """How many (visit, view) pairs have the view 1 to ``horizon`` seconds before the visit start."""
    p = _pipe(spark, root)
    visits = p.visits.withColumn("visit_duration", F.lit(0).cast("bigint"))
    events = p.view_events(horizon)
    pairs = att.attach_events(visits, events, p.heavy_over("access_views", "visits"), horizon, p.config.coarse_bucket_seconds)
    return (pairs.select((F.col("visit_start_time") - F.col("event_time")).cast("int").alias("offset"))
            .groupBy("offset").agg(F.count(F.lit(1)).alias("pairs")))


def approx_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of visit values for every page."""
    return sketches.approx_value_quantiles(_pipe(spark, root).values)


def approx_page_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct visitors of every page, with exact view counts."""
    return sketches.approx_page_visitors(_pipe(spark, root).deduplicated)


# --- exported files and the precision screen ----------------------------------------------

def parsed_sample_lines(spark: SparkSession, root: str) -> DataFrame:
    """Exported sample lines as typed page statistics with their number list."""
    return parse_sample_lines(read_lines(spark, table_path(root, "stat_lines")))


def sample_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 2.5/97.5 percentiles of each exported list, by linear interpolation.

    Computed with array functions on each row: sort, then interpolate between
    neighbouring ranks, so no list is exploded or shuffled.
    """
    parsed = parsed_sample_lines(spark, root)
    s = F.array_sort(F.col("cpms"))
    k = F.size(F.col("cpms"))

    def at(p: float):
        pos = F.lit(p) * (k - 1)
        lo = F.floor(pos).cast("int")
        hi = F.ceil(pos).cast("int")
        v_lo = F.element_at(s, lo + 1)
        v_hi = F.element_at(s, hi + 1)
        return F.when(k > 0, v_lo + (pos - lo) * (v_hi - v_lo))

    return parsed.select(*PAGE_KEY, k.cast("int").alias("k"), at(0.5).alias("bootstrap_mean"),
                         at(0.025).alias("left_border"), at(0.975).alias("right_border"))


def bootstrap_sample_file(spark: SparkSession, root: str, config: PageValueConfig = DEFAULT) -> DataFrame:
    """Each exported sample line with a bootstrap median and 95 percent interval of its list.

    The five leading fields pass through unchanged; repeated lines stay
    separate rows.  Every line's list is spread into rows and resampled by the
    distributed bootstrap, seeded from the line's text so the result does not
    depend on partitioning.
    """
    lines = read_lines(spark, table_path(root, "stat_lines")).withColumn("_seedkey", F.xxhash64("line"))
    with_seed = parse_sample_lines(lines, keep=("_seedkey",))
    return bootstrap_sample_table(
        with_seed, "cpms", "_seedkey", replicates=config.replicates, max_draws=config.max_draws,
        seed=config.seed, alpha=config.alpha, block_rows=config.bootstrap_block_rows).drop("_seedkey")


def sample_list_sizes(spark: SparkSession, root: str, tag: str = "sizes") -> DataFrame:
    """Length of each keyed number list, tagged with a constant label."""
    parsed = parse_list_lines(read_lines(spark, table_path(root, "list_lines")))
    return sample_sizes(parsed, "key", "list", tag)


def _page_stats(spark: SparkSession, root: str, mean_col: str = "cpm_avg") -> DataFrame:
    schema = f"page_type int, page_id string, `{mean_col}` double, n long, sd double"
    return spark.read.schema(schema).parquet(table_path(root, "page_stats"))


def precision_pvalues(spark: SparkSession, root: str, mean_col: str = "cpm_avg") -> DataFrame:
    """Student-t precision p-value of every row of the page statistics file."""
    return add_pvalues(_page_stats(spark, root, mean_col), mean_col=mean_col)


def reliable_pages(spark: SparkSession, root: str, level: float = 0.05) -> DataFrame:
    """Rows of the page statistics file whose precision p-value is below ``level``."""
    return keep_reliable(precision_pvalues(spark, root), level)


def precision_screen(spark: SparkSession, root: str, mean_col: str = "cpm_avg", level: float = 0.05,
                     stats_csv: str | None = None) -> DataFrame:
    """Read the page statistics, or a CSV file of them with a header, and keep the pages with a precise mean."""
    stats = _page_stats(spark, root, mean_col) if stats_csv is None else read_page_stats(spark, stats_csv, "csv", mean_col)
    return keep_reliable(add_pvalues(stats, mean_col=mean_col), level)



# --- incremental and streaming ------------------------------------------------------------

def _window_days(config: PageValueConfig) -> list[str]:
    from datetime import date, timedelta
    first, last = date.fromisoformat(config.start), date.fromisoformat(config.end)
    return [(first + timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def incremental_page_stats(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Page statistics kept by daily refreshes merged into stored tables.

    Runs the refresh for the second half of the window's days, then the first
    half, then reruns one day, and returns the stored page table; it equals
    the statistics computed over the whole window at once.
    """
    from pageworth.plans.incremental import refresh_days
    from pageworth.session import scratch_folder
    state = state or scratch_folder(spark, "incremental-page-stats")
    days = _window_days(DEFAULT)
    half = len(days) // 2
    refresh_days(spark, root, state, days[half:])
    refresh_days(spark, root, state, days[:half])
    store = refresh_days(spark, root, state, [days[half]])
    return store.page_stats()


def streaming_click_revenue(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Priced click revenue per kind and day, from the click logs read as streams."""
    from pageworth.session import scratch_folder
    from pageworth.streaming.streams import click_revenue_stream
    state = state or scratch_folder(spark, "streaming-click-revenue")
    return click_revenue_stream(spark, root, f"{state}/checkpoint", f"{state}/sink")


def streaming_reload_removal(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Reload-free page views, from the access log read as a stream."""
    from pageworth.session import scratch_folder
    from pageworth.streaming.streams import reload_free_views_stream
    state = state or scratch_folder(spark, "streaming-reload-removal")
    return reload_free_views_stream(spark, root, state)


def streaming_page_values(spark: SparkSession, root: str, state: str | None = None,
                          min_visits: int = DEFAULT.min_visits) -> DataFrame:
    """Supported page statistics, from the four logs read as streams."""
    from pageworth.session import scratch_folder
    from pageworth.streaming.streams import page_values_stream
    state = state or scratch_folder(spark, "streaming-page-values")
    return page_values_stream(spark, root, state, DEFAULT.but(min_visits=min_visits))


def attributed_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Priced click revenue per kind and day, and how much of it page values can see.

    ``in_visit_revenue`` is the revenue of clicks inside at least one visit of
    their user, ``viewed_visit_revenue`` of clicks inside at least one visit
    that also has a page view; ``viewed_share`` is the latter over all
    revenue.  A click in several overlapping visits counts once.
    """
    p = _pipe(spark, root)
    click = ["kind", "day", "user_id", "event_time", "price"]
    clicks = _priced_clicks(p).select("kind", "day", "user_id", F.col("click_time").alias("event_time"), "price")
    views = att.viewed_visit_ids(p.attach(p.view_events(), p.config.lead_seconds))
    visits = p.visits.join(views.withColumn("_viewed", F.lit(True)), "visit_id", "left")
    equal = clicks.groupBy(*click).agg(F.count("*").alias("_copies")).withColumn("lead", F.lit(0))
    inside = (att.attach_events(visits, equal, p.heavy, 0, p.config.coarse_bucket_seconds, (*click, "_copies", "_viewed"))
              .groupBy(*click, "_copies").agg(F.max("_viewed").alias("_viewed")))
    value = F.col("price") * F.col("_copies")
    found = inside.groupBy("kind", "day").agg(
        F.sum(value).alias("_inside"), F.sum(F.when(F.col("_viewed"), value)).alias("_viewed"))
    viewed = F.coalesce("_viewed", F.lit(0.0))
    return (quality.daily_click_revenue(clicks).join(found, ["kind", "day"], "left")
            .select("kind", "day", "clicks", "revenue", F.coalesce("_inside", F.lit(0.0)).alias("in_visit_revenue"),
                    viewed.alias("viewed_visit_revenue"),
                    F.when(F.col("revenue") != 0, viewed / F.col("revenue")).alias("viewed_share")))


def page_value_by_entry_page(spark: SparkSession, root: str) -> DataFrame:
    """Each page's value split by whether the page opened the visit: landing pages versus browsing.

    A visit's entry page is its first view, reloads included (earliest second,
    then page type, page id and request), found with a per-visit ``min`` of a
    struct, an aggregate Spark combines map-side.  ``cpm_entry`` and
    ``n_entry`` cover the visits the page opened, ``cpm_other`` and
    ``n_other`` the rest; a side without visits is NULL and 0.
    """
    p = _pipe(spark, root)
    lead = p.config.lead_seconds
    first_view = (p.attach(att.page_view_events(p.classified, lead), lead, "access_views")
                  .groupBy("visit_id")
                  .agg(F.min(F.struct("event_time", "page_type", "page_id", "request")).alias("_first"))
                  .select("visit_id", F.col("_first.page_type").alias("_entry_type"),
                          F.col("_first.page_id").alias("_entry_id")))
    values = p.values.join(first_view, "visit_id", "inner").withColumn(
        "_entry", (F.col("page_type") == F.col("_entry_type")) & (F.col("page_id") == F.col("_entry_id")))
    entry, value = F.col("_entry"), F.col("cpm_visit")
    return values.groupBy(*PAGE_KEY).agg(
        F.avg(F.when(entry, value)).alias("cpm_entry"),
        F.count_if(entry).alias("n_entry"),
        F.avg(F.when(~entry, value)).alias("cpm_other"),
        F.count_if(~entry).alias("n_other"))


# Visit duration bands, in seconds: (lower bound, label); each band runs to the next bound.
DURATION_BANDS = ((-(1 << 63), "negative"), (0, "0s"), (1, "1s-1m"), (60, "1m-5m"), (300, "5m-30m"), (1800, "30m-2h"), (7200, "2h+"))


def visit_duration_profile(spark: SparkSession, root: str) -> DataFrame:
    """Clean visits by duration band, with what got attached to them, to judge the visit window.

    Per band: visits, visits with at least one attached view, attached views,
    CPA and CPC clicks and their revenue.  Zero-length visits can only catch
    views through the logging lead.
    """
    p = _pipe(spark, root)
    per_visit = p.timeline.groupBy("visit_id").agg(
        F.count_if(F.col("event") == att.ACCESS).alias("views"),
        F.count_if(F.col("event") == att.CPA_CLICK).alias("cpa_clicks"),
        F.count_if(F.col("event") == att.CPC_CLICK).alias("cpc_clicks"),
        F.sum(F.when(F.col("event") != att.ACCESS, F.col("price"))).alias("revenue"))
    band = low_of = None
    for low, label in reversed(DURATION_BANDS):  # widest bound first: the first match is the band
        cond = F.col("visit_duration") >= F.lit(low)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
        low_of = F.when(cond, F.lit(low)) if low_of is None else low_of.when(cond, F.lit(low))
    visits = (p.visits.select("visit_id", band.alias("band"), low_of.cast("bigint").alias("band_start"))
              .where(F.col("band").isNotNull())
              .join(per_visit, "visit_id", "left"))
    views = F.coalesce(F.col("views"), F.lit(0))
    return visits.groupBy("band", "band_start").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(views > 0).alias("visits_with_views"),
        F.sum(views).cast("bigint").alias("views"),
        F.sum(F.coalesce(F.col("cpa_clicks"), F.lit(0))).cast("bigint").alias("cpa_clicks"),
        F.sum(F.coalesce(F.col("cpc_clicks"), F.lit(0))).cast("bigint").alias("cpc_clicks"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))


def page_transition_values(spark: SparkSession, root: str) -> DataFrame:
    """Value of the steps from page to page within visits, to see which navigation paths earn."""
    p = _pipe(spark, root)
    return attr.page_transitions(p.scored, p.heavy, p.config.coarse_bucket_seconds)


def page_value_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Page values split by how the visitor arrived; visits of unknown source form the group NULL."""
    sources = read_table(spark, table_path(root, "visit_sources"), "visit_sources")
    values = _pipe(spark, root).values.join(sources, "visit_id", "left")
    return attr.page_value_stats(values, extra_keys=("source",))


def divided_page_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per page with every click shared among the views before it, so that pages add up to the clicks."""
    p = _pipe(spark, root)
    return attr.divided_revenue(p.stored_timeline, p.heavy, p.config.coarse_bucket_seconds)


def single_visitor_influence(spark: SparkSession, root: str) -> DataFrame:
    """How far each page's value hangs on any one visitor, to spot pages carried by a crawler or a single shopper."""
    values = attr.visit_page_value(_pipe(spark, root).scored, extra_keys=("user_id",))
    return attr.single_visitor_influence(values)


def interval_by_sample_size(spark: SparkSession, root: str, sizes: tuple[int, ...] = (1_000, 10_000, 100_000),
                            min_visits: int = DEFAULT.min_visits, seed: int = DEFAULT.seed) -> DataFrame:
    """Bootstrap intervals of supported pages at chosen sample sizes, to see how many visits a page needs."""
    p = _pipe(spark, root, min_visits=min_visits, seed=seed)
    pages = attr.supported_pages(attr.page_value_stats(p.checkpointed_values), min_visits).select(*PAGE_KEY, "n")
    intervals = reduce(DataFrame.unionByName, [
        percentile_interval(p.resample(size), PAGE_KEY, p.config.alpha).withColumn("sample_size", F.lit(size).cast("long"))
        for size in sizes])
    return pages.join(intervals, PAGE_KEY).select(
        *PAGE_KEY, "sample_size", "n", "bootstrap_mean", "left_border", "right_border")
