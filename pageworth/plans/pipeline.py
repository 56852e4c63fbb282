"""The page-value job as one lazy plan, with every intermediate result exposed.

``PageValuePipeline`` reads the four logs from a folder that holds one
``<table>.parquet`` file or directory per log and builds each stage on
demand.  Nothing runs until an action is called on one of the frames, so
Catalyst sees the whole plan: windows and pruned columns reach the scans,
and exchanges that several branches share are computed once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pageworth.config import DEFAULT, PageValueConfig
from pageworth.operators import attach as att
from pageworth.operators import attribution as attr
from pageworth.operators import cleaning
from pageworth.operators.bootstrap import bootstrap_replicate_means, percentile_interval
from pageworth.operators.reloads import drop_reloads
from pageworth.operators.skew import busy_users, heavy_users, with_span
from pageworth.session import checkpoint_root, stored
from pageworth.sources.logs import scan_log

PAGE_KEY = attr.PAGE_KEY
#: Hash groups of users by which logs are scoped.
USER_GROUPS = 1 << 20


def table_path(root: str, name: str) -> str:
    """Location of a table inside a folder of tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _user_group() -> Column:
    return F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS))


class PageValuePipeline:
    """Every stage of the page-value job over the logs in ``root``."""

    def __init__(self, spark: SparkSession, root: str, config: PageValueConfig = DEFAULT,
                 page_id: str | None = None, users: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.config = config
        # optional drill-down: keep only views of this page id (any type) before reload removal
        self.page_id = page_id
        # optional scope: these users (a ``user_id`` frame) and the few who share a hash group with
        # them; every stage is per user, so the results are exactly those of the unscoped job
        self.users = users

    def _scoped(self, df: DataFrame) -> DataFrame:
        if self.users is None:
            return df
        return df.join(F.broadcast(self._user_groups), _user_group() == F.col("_group"), "left_semi")

    @cached_property
    def _user_groups(self) -> DataFrame:
        """The users' hash groups: however many users there are, small enough to send to every task, so logs stay in place."""
        return stored(self.users.select(_user_group().alias("_group")).distinct(), "user-groups")

    # --- scans -----------------------------------------------------------------
    def scan(self, name: str, start: str | None = None, end: str | None = None) -> DataFrame:
        return scan_log(self.spark, table_path(self.root, name), name, start, end)

    @cached_property
    def access_log(self) -> DataFrame:
        c = self.config
        return self.scan("access_log", c.start, c.end)

    @cached_property
    def cpa_log(self) -> DataFrame:
        c = self.config
        return self.scan("cpa_clicks", c.start, c.end)

    @cached_property
    def cpc_log(self) -> DataFrame:
        c = self.config
        return self.scan("cpc_clicks", c.start, c.end)

    @cached_property
    def visits_log(self) -> DataFrame:
        c = self.config
        return self.scan("visits", c.start, c.visits_end)

    # --- cleaning ----------------------------------------------------------------
    @cached_property
    def access_views(self) -> DataFrame:
        return self._scoped(cleaning.clean_page_views(self.access_log, self.config.ok_status))

    @cached_property
    def classified(self) -> DataFrame:
        views = cleaning.classify_views(self.access_views, self.config.source_tz)
        if self.page_id is not None:
            views = cleaning.select_page(views, self.page_id)
        return views

    @cached_property
    def cpa(self) -> DataFrame:
        c = self.config
        return self._scoped(cleaning.cpa_click_revenue(self.cpa_log, c.cpa_coefficient, c.source_tz))

    @cached_property
    def cpc(self) -> DataFrame:
        c = self.config
        return self._scoped(cleaning.cpc_click_revenue(self.cpc_log, c.cpc_rate, c.cpc_divisor, c.source_tz))

    @cached_property
    def visits(self) -> DataFrame:
        return self._scoped(cleaning.clean_visits(self.visits_log))

    def heavy_over(self, *inputs: str) -> DataFrame:
        """Heavy users and their time buckets, searched once over the cleaned scans that a query reads.

        What was found over more logs serves as well.
        """
        for known, found in self._heavy.items():
            if set(inputs) <= set(known):
                return found
        times = {"access_views": "eventtime", "cpa": "click_time", "cpc": "click_time", "visits": "visit_start_time"}
        c = self.config
        rows = [with_span(getattr(self, name), times[name]) for name in inputs]
        busy = stored(busy_users(rows, c.heavy_rows), "busy-users")
        self._heavy[inputs] = stored(heavy_users([r.join(busy, "user_id", "left_semi") for r in rows],
                                                 c.heavy_rows, c.coarse_bucket_seconds), "heavy-users")
        return self._heavy[inputs]

    @cached_property
    def _heavy(self) -> dict[tuple[str, ...], DataFrame]:
        return {}

    @property
    def heavy(self) -> DataFrame:
        """Heavy users over all four logs."""
        return self.heavy_over("access_views", "cpa", "cpc", "visits")

    # --- reloads and timeline ------------------------------------------------------
    @cached_property
    def deduplicated(self) -> DataFrame:
        return drop_reloads(self.classified, self.heavy_over("access_views"), self.config.coarse_bucket_seconds)

    @cached_property
    def deduplicated_pages(self) -> DataFrame:
        """Reload-free views without request texts, which are most of a view's bytes."""
        views = self.classified.withColumn("request", F.lit(None).cast("string"))
        return drop_reloads(views, self.heavy_over("access_views"), self.config.coarse_bucket_seconds)

    def view_events(self, lead: int | None = None, requests: bool = True) -> DataFrame:
        views = self.deduplicated if requests else self.deduplicated_pages
        return att.page_view_events(views, self.config.lead_seconds if lead is None else lead)

    @cached_property
    def cpa_events(self) -> DataFrame:
        return att.click_events(self.cpa, att.CPA_CLICK)

    @cached_property
    def cpc_events(self) -> DataFrame:
        return att.click_events(self.cpc, att.CPC_CLICK)

    def attach(self, events: DataFrame, max_lead: int, *inputs: str) -> DataFrame:
        """Place events inside visits; ``inputs`` names the logs they come from, all by default."""
        heavy = self.heavy_over(*inputs, "visits") if inputs else self.heavy
        return att.attach_events(self.visits, events, heavy, max_lead, self.config.coarse_bucket_seconds)

    def timeline_with(self, lead: int, requests: bool = True) -> DataFrame:
        """Views (with the given lead), CPA and CPC clicks attached to visits in one join; ``requests``: with request texts."""
        self.heavy  # searched over all logs first, so that reload removal need not search again
        events = att.union_events([self.view_events(lead, requests), self.cpa_events, self.cpc_events])
        return self.attach(events, max(lead, 0))

    @cached_property
    def timeline(self) -> DataFrame:
        """Visit timeline plus ``visit_day``."""
        return self.timeline_with(self.config.lead_seconds)

    @cached_property
    def stored_timeline(self) -> DataFrame:
        """The timeline, worked out once for plans that read it twice; page values need no request texts, so it has none."""
        return stored(self.timeline_with(self.config.lead_seconds, requests=False), "timeline")

    # --- attribution -------------------------------------------------------------------
    def score(self, timeline: DataFrame, sums=None) -> DataFrame:
        """Downstream revenue of a stored timeline."""
        return attr.downstream_revenue(timeline, self.heavy, self.config.coarse_bucket_seconds, sums)

    @cached_property
    def scored(self) -> DataFrame:
        return self.score(self.stored_timeline)

    @cached_property
    def values(self) -> DataFrame:
        """visit_id, page_type, page_id, visit_day, cpm_visit."""
        return attr.visit_page_value(self.scored, extra_keys=("visit_day",))

    @cached_property
    def stats(self) -> DataFrame:
        return attr.page_value_stats(self.values)

    @cached_property
    def supported(self) -> DataFrame:
        return attr.supported_pages(self.stats, self.config.min_visits)

    # --- bootstrap -----------------------------------------------------------------------
    @cached_property
    def checkpointed_values(self) -> DataFrame:
        """Visit-page values written once to the checkpoint folder (runs the plan up to here).

        The report reads the values twice (for page statistics and as the
        bootstrap sample); a reliable checkpoint computes the whole upstream
        plan once and cuts its lineage, so a lost executor costs a re-read of
        the checkpoint, not of the logs.
        """
        checkpoint_root(self.spark)
        return self.values.checkpoint(eager=True)

    @cached_property
    def replicate_means(self) -> DataFrame:
        """Replicate means of every supported page's visit values."""
        return self.resample()

    def resample(self, sample_size: int | None = None) -> DataFrame:
        """Replicate means with as many draws as a page has visits, or exactly ``sample_size``."""
        c = self.config
        values = self.checkpointed_values
        supported = attr.supported_pages(attr.page_value_stats(values), c.min_visits)
        values = (values.join(supported.select(*PAGE_KEY, "n"), PAGE_KEY, "inner")
                  .withColumn("_seedkey", F.xxhash64(*PAGE_KEY)))
        return bootstrap_replicate_means(
            values, PAGE_KEY, value_col="cpm_visit", size_col="n", unit_col="visit_id",
            seed_col="_seedkey", replicates=c.replicates, max_draws=c.max_draws, seed=c.seed,
            block_rows=c.bootstrap_block_rows, sample_size=sample_size)

    @cached_property
    def report(self) -> DataFrame:
        """page_type, page_id, cpm, n, sd, bootstrap_mean, left_border, right_border."""
        interval = percentile_interval(self.replicate_means, PAGE_KEY, self.config.alpha)
        supported = attr.supported_pages(attr.page_value_stats(self.checkpointed_values), self.config.min_visits)
        return (supported.join(interval, PAGE_KEY, "left")
                .select(*PAGE_KEY, "cpm", "n", "sd", "bootstrap_mean", "left_border", "right_border"))


__all__ = ["PageValuePipeline", "table_path"]
