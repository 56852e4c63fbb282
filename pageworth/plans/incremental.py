"""Daily refresh: merge new days of logs into stored visit-page values and page statistics.

Every stage of the job is per visitor: reload removal follows one user's
views, clicks and views join visits of the same user, and a visit belongs to
one user.  So the rows a day changes are exactly the results of the users
who have rows on that day, and recomputing those users over the whole window
(late rows, reloads across days and visits spanning midnight included) gives
their final values.  A run therefore

1. finds the users with rows on the given days, in any of the four logs;
2. recomputes their visit-page values over the window, scoped to them;
3. replaces their rows in the visit-page store (keyed by user, so rows that
   vanished are deleted) and the statistics of every page they touch, before
   or after, in the page store; and
4. commits both stores at once through the shared run manifest.

Runs for all days, in any order and with any reruns, leave the page store
equal to the statistics of the whole window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageworth.config import DEFAULT, PageValueConfig
from pageworth.operators import attribution as attr
from pageworth.plans.pipeline import PageValuePipeline, table_path
from pageworth.plans.store import KeyedStore, RunManifest
from pageworth.sources.logs import read_table

PAGE_KEY = attr.PAGE_KEY

VISIT_VALUE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("visit_id", T.LongType()),
    T.StructField("page_type", T.IntegerType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("visit_day", T.DateType()),
    T.StructField("cpm_visit", T.DoubleType()),
])

PAGE_STATS_SCHEMA = T.StructType([
    T.StructField("page_type", T.IntegerType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("cpm", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("sd", T.DoubleType()),
])


class PageValueState:
    """The stored visit-page values and page statistics under one state folder."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark = spark
        self.state = state.rstrip("/")
        self.manifest = RunManifest(spark, f"{self.state}/runs")
        self.visit_values = KeyedStore(spark, f"{self.state}/visit_values", ["user_id"],
                                       VISIT_VALUE_SCHEMA, self.manifest)
        self.pages = KeyedStore(spark, f"{self.state}/pages", PAGE_KEY, PAGE_STATS_SCHEMA, self.manifest)

    def page_stats(self) -> DataFrame:
        return self.pages.current()

    def pin_users(self, users: DataFrame, run: int) -> DataFrame:
        """Write the run's user set once, so every step reads it instead of recomputing it."""
        path = f"{self.state}/touched_users/run={run}"
        users.select("user_id").distinct().write.mode("overwrite").parquet(path)
        return self.spark.read.schema("user_id string").parquet(path)

    def merge_users(self, pipeline: PageValuePipeline, users: DataFrame, run: int, note: str = "") -> None:
        """Recompute ``users`` with ``pipeline`` (scoped to the same users) and commit the new rows as ``run``, once."""
        if not self.manifest.committed().where(F.col("run") == run).isEmpty():
            return  # a replayed batch: its rows are visible already
        fresh = attr.visit_page_value(pipeline.scored, extra_keys=("visit_day", "user_id"))
        self.visit_values.write(fresh.join(users, "user_id", "left_semi"), users, run)
        new_rows = self.spark.read.schema(VISIT_VALUE_SCHEMA).parquet(f"{self.visit_values.rows_path}/run={run}")
        old_rows = self.visit_values.history().join(users, "user_id", "left_semi")
        touched_pages = (new_rows.where(F.col("page_type").isNotNull()).select(*PAGE_KEY)
                         .unionByName(old_rows.select(*PAGE_KEY)).distinct())
        # Pin the page set before the commit changes what ``current`` returns.
        pages_path = f"{self.state}/touched_pages/run={run}"
        touched_pages.write.mode("overwrite").parquet(pages_path)
        touched_pages = self.spark.read.parquet(pages_path)

        stats = attr.page_value_stats(self.visit_values.current(staged=run)).join(touched_pages, PAGE_KEY, "left_semi")
        self.pages.write(stats, touched_pages, run)
        self.manifest.commit(run, note)


def users_on_days(spark: SparkSession, tables: str, days: list[str], config: PageValueConfig = DEFAULT) -> DataFrame:
    """Users with rows on any of ``days`` (day partitions) in the access, click or visit logs."""
    wanted = F.col("day").isin([F.lit(d).cast("date") for d in days])
    in_events = F.col("day").between(F.lit(config.start).cast("date"), F.lit(config.end).cast("date"))
    in_visits = F.col("day").between(F.lit(config.start).cast("date"), F.lit(config.visits_end).cast("date"))
    parts = [
        read_table(spark, table_path(tables, "access_log"), "access_log").where(wanted & in_events).select("user_id"),
        read_table(spark, table_path(tables, "cpa_clicks"), "cpa_clicks").where(wanted & in_events)
        .select(F.col("cookie").alias("user_id")),
        read_table(spark, table_path(tables, "cpc_clicks"), "cpc_clicks").where(wanted & in_events)
        .select(F.col("cookie").alias("user_id")),
        read_table(spark, table_path(tables, "visits"), "visits").where(wanted & in_visits).select("user_id"),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("user_id").isNotNull()).distinct()


def refresh_days(spark: SparkSession, tables: str, state: str, days: list[str],
                 config: PageValueConfig = DEFAULT) -> PageValueState:
    """Merge what ``days`` change into the stores under ``state``; rerunning a day changes nothing."""
    store = PageValueState(spark, state)
    run = RunManifest.new_run()
    users = store.pin_users(users_on_days(spark, tables, days, config), run)
    pipeline = PageValuePipeline(spark, tables, config, users=users)
    store.merge_users(pipeline, users, run, note=",".join(days))
    return store
