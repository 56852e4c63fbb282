"""Streaming and incremental results equal the batch results, across batches, restarts and reruns."""

import os
import random

import pytest
from pyspark.sql import functions as F

from sql_compare import diff
from pageworth.config import DEFAULT
from pageworth.plans import queries
from pageworth.plans.incremental import refresh_days
from pageworth.sources import schemas
from pageworth.streaming.streams import click_revenue_stream, page_values_stream, reload_free_views_stream

LOGS = ("access_log", "cpa_clicks", "cpc_clicks", "visits")


def _arrivals(spark, source, target, parts=4, seed=11):
    """Copy each log into ``parts`` files of shuffled rows (late and repeated rows stay), returned per part."""
    waves = [[] for _ in range(parts)]
    for name in LOGS:
        df = spark.read.schema(schemas.LOG_SCHEMAS[name]).parquet(os.path.join(source, f"{name}.parquet"))
        shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
        for i in range(parts):
            waves[i].append((name, shuffled.where(F.col("_part") == i).drop("_part")))
    return waves


def _land(target, wave):
    for name, df in wave:
        df.coalesce(1).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


def _same(a, b):
    extra, missing = diff([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not extra and not missing, (extra[:3], missing[:3])


@pytest.fixture(scope="module")
def arrivals(spark, data_dir, tmp_path_factory):
    return _arrivals(spark, os.path.join(data_dir, "sf0.001"), None)


def test_click_revenue_stream_survives_restart(spark, arrivals, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    _land(src, arrivals[0])
    _land(src, arrivals[1])
    click_revenue_stream(spark, src, f"{state}/ckpt", f"{state}/sink", max_files_per_trigger=1)
    _land(src, arrivals[2])
    _land(src, arrivals[3])
    got = click_revenue_stream(spark, src, f"{state}/ckpt", f"{state}/sink", max_files_per_trigger=1)
    _same(got, queries.daily_click_revenue(spark, src))


def test_reload_removal_stream_withdraws_reloads(spark, arrivals, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    for wave in arrivals[:2]:
        _land(src, wave)
    reload_free_views_stream(spark, src, state, max_files_per_trigger=1)
    for wave in arrivals[2:]:
        _land(src, wave)
    got = reload_free_views_stream(spark, src, state, max_files_per_trigger=1)
    _same(got, queries.deduplicated_views(spark, src))


def test_page_values_stream(spark, arrivals, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    for wave in arrivals[:3]:
        _land(src, wave)
    page_values_stream(spark, src, state, DEFAULT.but(min_visits=0), max_files_per_trigger=2)
    _land(src, arrivals[3])
    got = page_values_stream(spark, src, state, DEFAULT.but(min_visits=0), max_files_per_trigger=2)
    _same(got, queries.supported_pages(spark, src, min_visits=0))


def test_incremental_refresh_any_order_with_reruns(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    days = queries._window_days(DEFAULT)
    order = days[:]
    random.Random(5).shuffle(order)
    groups = [order[i:i + 8] for i in range(0, len(order), 8)]
    state = str(tmp_path / "state")
    for g in groups:
        store = refresh_days(spark, tables, state, g)
    before = [tuple(r) for r in store.page_stats().collect()]
    store = refresh_days(spark, tables, state, [order[0]])  # a rerun changes nothing
    extra, missing = diff([tuple(r) for r in store.page_stats().collect()], before)
    assert not extra and not missing
    _same(store.page_stats(), queries.page_value_stats(spark, tables))


def test_continuous_click_revenue_stream(spark, arrivals, tmp_path):
    from pageworth.streaming.streams import click_revenue, start_click_revenue_stream
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    _land(src, arrivals[0])
    query = start_click_revenue_stream(spark, src, f"{state}/ckpt", f"{state}/sink", processing_time="1 second")
    try:
        query.processAllAvailable()
        for wave in arrivals[1:]:
            _land(src, wave)
        query.processAllAvailable()
    finally:
        query.stop()
    _same(click_revenue(spark, f"{state}/sink"), queries.daily_click_revenue(spark, src))


@pytest.mark.parametrize("stream", [reload_free_views_stream, page_values_stream])
def test_batches_are_not_held_in_memory(spark, data_dir, tmp_path, monkeypatch, stream):
    """A task that reads a kept batch gets all columns of its rows, unpacked; from the stored rows it takes what it needs."""
    def refuse(*_):
        raise AssertionError("a batch is kept in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    stream(spark, os.path.join(data_dir, "sf0.001"), str(tmp_path / "state")).count()
