"""Streaming queries: click revenue per day, reload-free views and page values."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pageworth.config import DEFAULT, PageValueConfig
from pageworth.operators import cleaning
from pageworth.operators.reloads import drop_reloads
from pageworth.operators.skew import heavy_users, with_span
from pageworth.plans.incremental import PageValueState
from pageworth.plans.pipeline import PageValuePipeline, table_path
from pageworth.plans.store import KeyedStore, RunManifest
from pageworth.sources import schemas
from pageworth.sources.logs import in_window

LOGS = ("access_log", "cpa_clicks", "cpc_clicks", "visits")


def read_log_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log as an append-only file stream with its declared schema.

    ``path`` is a folder that receives Parquet files, or a single Parquet
    file (read as a stream of that one file).
    """
    reader = spark.readStream.schema(schemas.LOG_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    try:
        spark.read.parquet(path + "/*")
        return reader.parquet(path)
    except AnalysisException:
        # a single file: stream it through a glob that matches only that file
        path = path.rstrip("/")
        parent = path.rsplit("/", 1)[0]
        return reader.option("basePath", parent).parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query_builder, checkpoint: str, batch_fn, output_mode: str = "append",
         processing_time: str | None = None) -> StreamingQuery:
    """Start the stream; without ``processing_time`` it processes what is there and stops.

    With ``processing_time`` (say ``"1 minute"``) the query keeps running and
    the returned handle is the caller's to watch and stop.
    """
    writer = (query_builder.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn))
    if processing_time is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time).start()


# --- click revenue -----------------------------------------------------------------------

def click_revenue_stream(spark: SparkSession, tables: str, checkpoint: str, sink: str,
                         config: PageValueConfig = DEFAULT, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the click logs that have arrived, then return the per-day table."""
    start_click_revenue_stream(spark, tables, checkpoint, sink, config, max_files_per_trigger)
    return click_revenue(spark, sink)


def click_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """The per-day table under ``sink`` as the last complete batch left it; empty before the first."""
    last = RunManifest(spark, f"{sink}/runs").committed().agg(F.max("run")).first()[0]
    if last is None:
        return spark.createDataFrame([], "kind string, day date, clicks long, revenue double")
    return spark.read.parquet(f"{sink}/totals/run={last}")


def start_click_revenue_stream(spark: SparkSession, tables: str, checkpoint: str, sink: str,
                               config: PageValueConfig = DEFAULT, max_files_per_trigger: int | None = None,
                               processing_time: str | None = None) -> StreamingQuery:
    """Running priced click revenue per kind and day, kept in a checkpointed state store.

    A plain streaming aggregation: the state holds one row per (kind, day),
    late rows land on their own day however late they arrive, and every
    micro-batch writes the small result table anew beside the earlier ones, so
    readers always find a complete one.
    """
    c = config
    cpa = (read_log_stream(spark, table_path(tables, "cpa_clicks"), "cpa_clicks", max_files_per_trigger)
           .where(in_window(c.start, c.end)))
    cpc = (read_log_stream(spark, table_path(tables, "cpc_clicks"), "cpc_clicks", max_files_per_trigger)
           .where(in_window(c.start, c.end)))
    priced = (cleaning.cpa_click_revenue(cpa, c.cpa_coefficient, c.source_tz).withColumn("kind", F.lit("cpa"))
              .unionByName(cleaning.cpc_click_revenue(cpc, c.cpc_rate, c.cpc_divisor, c.source_tz)
                           .withColumn("kind", F.lit("cpc"))))
    totals = priced.groupBy("kind", "day").agg(
        F.count(F.lit(1)).alias("clicks"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))

    manifest = RunManifest(spark, f"{sink}/runs")

    def write(batch: DataFrame, batch_id: int) -> None:
        if manifest.committed().where(F.col("run") == batch_id).isEmpty():  # else a replayed batch
            batch.write.mode("overwrite").parquet(f"{sink}/totals/run={batch_id}")
            manifest.commit(batch_id, "totals")

    return _run(totals, checkpoint, write, output_mode="complete", processing_time=processing_time)


# --- bronze storage shared by the stateful streams -------------------------------------

def _bronze_path(state: str, name: str) -> str:
    return table_path(f"{state.rstrip('/')}/bronze", name)


def _write_bronze(batch: DataFrame, state: str, name: str, batch_id: int) -> DataFrame:
    """Store a batch's rows of one log; returns them as stored, so that later steps read only the columns they need."""
    path = f"{_bronze_path(state, name)}/batch={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    return batch.sparkSession.read.schema(batch.schema).parquet(path)


def _tagged_union(spark: SparkSession, tables: str, names: tuple[str, ...],
                  max_files_per_trigger: int | None) -> DataFrame:
    """Several logs as one stream: each row tagged with its log, columns unioned by name."""
    frames = [read_log_stream(spark, table_path(tables, n), n, max_files_per_trigger).withColumn("_log", F.lit(n))
              for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _split(batch: DataFrame, name: str) -> DataFrame:
    cols = [f.name for f in schemas.LOG_SCHEMAS[name].fields]
    return batch.where(F.col("_log") == name).select(*cols)


def _batch_users(logs: list[DataFrame]) -> DataFrame:
    users = [log.select(F.col("cookie" if "cookie" in log.columns else "user_id").alias("user_id")) for log in logs]
    return reduce(DataFrame.unionByName, users).where(F.col("user_id").isNotNull()).distinct()


# --- reload-free views ----------------------------------------------------------------------

def reload_free_views_stream(spark: SparkSession, tables: str, state: str, config: PageValueConfig = DEFAULT,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the access log that has arrived, then return the current reload-free views."""
    start_reload_free_views_stream(spark, tables, state, config, max_files_per_trigger)
    return reload_free_views(spark, state)


def reload_free_views(spark: SparkSession, state: str) -> DataFrame:
    """The reload-free views currently committed under ``state``."""
    manifest = RunManifest(spark, f"{state.rstrip('/')}/runs")
    return KeyedStore(spark, f"{state.rstrip('/')}/views", ["user_id"], schemas.PAGE_VIEW, manifest).current()


def start_reload_free_views_stream(spark: SparkSession, tables: str, state: str, config: PageValueConfig = DEFAULT,
                                   max_files_per_trigger: int | None = None,
                                   processing_time: str | None = None) -> StreamingQuery:
    """Deduplicated views kept current from the streaming access log.

    Each batch stores its rows, then recomputes reload removal for the users
    it touched over all of their stored views and replaces their rows; an
    earlier emitted view that a late row turned into a reload is withdrawn.
    """
    manifest = RunManifest(spark, f"{state.rstrip('/')}/runs")
    output = KeyedStore(spark, f"{state.rstrip('/')}/views", ["user_id"], schemas.PAGE_VIEW, manifest)
    c = config

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = _write_bronze(batch.drop("_log"), state, "access_log", batch_id)
        stored = spark.read.schema(schemas.ACCESS_LOG).parquet(_bronze_path(state, "access_log"))
        users = _batch_users([arrived])
        views = cleaning.clean_page_views(stored.where(in_window(c.start, c.end)), c.ok_status) \
            .join(users, "user_id", "left_semi")
        classified = cleaning.classify_views(views, c.source_tz)
        heavy = heavy_users([with_span(views, "eventtime")], c.heavy_rows, c.coarse_bucket_seconds)
        output.write(drop_reloads(classified, heavy, c.coarse_bucket_seconds), users, batch_id)
        manifest.commit(batch_id, "views")

    stream = _tagged_union(spark, tables, ("access_log",), max_files_per_trigger)
    return _run(stream, f"{state.rstrip('/')}/checkpoint", process, processing_time=processing_time)


# --- page values ------------------------------------------------------------------------------

def page_values_stream(spark: SparkSession, tables: str, state: str, config: PageValueConfig = DEFAULT,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the four logs that have arrived, then return the supported pages."""
    start_page_values_stream(spark, tables, state, config, max_files_per_trigger)
    stats = PageValueState(spark, state).page_stats()
    return stats.where((F.col("cpm") > 0) & (F.col("n") > F.lit(int(config.min_visits))))


def start_page_values_stream(spark: SparkSession, tables: str, state: str, config: PageValueConfig = DEFAULT,
                             max_files_per_trigger: int | None = None,
                             processing_time: str | None = None) -> StreamingQuery:
    """Page statistics kept current while the four logs stream in.

    Each batch stores its rows of every log, then merges the users it
    touched into the visit-page and page stores, recomputed over all stored
    rows with the job's windows; returns the supported pages of the final
    page store.
    """
    pages = PageValueState(spark, state)

    def process(batch: DataFrame, batch_id: int) -> None:
        arrived = [_write_bronze(_split(batch, name), state, name, batch_id) for name in LOGS]
        users = pages.pin_users(_batch_users(arrived), batch_id)
        pipeline = PageValuePipeline(spark, f"{state.rstrip('/')}/bronze", config, users=users)
        pages.merge_users(pipeline, users, batch_id)

    stream = _tagged_union(spark, tables, LOGS, max_files_per_trigger)
    return _run(stream, f"{state.rstrip('/')}/checkpoint", process, processing_time=processing_time)
