"""Every query that has a DuckDB statement returns the same rows as that statement."""

import os

import pytest

from sql_compare import diff, duck_rows
from pageworth.plans import queries
from pageworth.plans.query_sql import QUERY_SQL

NAMES = sorted(QUERY_SQL)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_dir, sample, name):
    root = os.path.join(data_dir, sample)
    df = getattr(queries, name)(spark, root)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duck_rows(root, QUERY_SQL[name])
    assert df.columns == cols
    extra, missing = diff(rows, expected)
    assert not extra and not missing, (extra[:3], missing[:3])


def test_ordered_timeline_is_in_order(spark, data_dir):
    rows = queries.ordered_timeline(spark, os.path.join(data_dir, "odd")).collect()
    keys = [(r.visit_start_time, r.visit_id, r.event_time) for r in rows]
    assert keys == sorted(keys)


def test_page_audit_is_in_order(spark, data_dir):
    rows = queries.page_audit(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows
    keys = [(r.visit_start_time, r.visit_id, r.event_time) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("name", ["deduplicated_views", "page_value_stats", "unattributed_clicks"])
def test_results_ignore_session_time_zone(spark, data_dir, name):
    root = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = [tuple(r) for r in getattr(queries, name)(spark, root).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    _, expected = duck_rows(root, QUERY_SQL[name])
    extra, missing = diff(rows, expected)
    assert not extra and not missing


@pytest.mark.parametrize("name", ["ordered_timeline", "page_audit"])
def test_listing_order_matches_sql(spark, data_dir, name):
    root = os.path.join(data_dir, "odd")
    got = [tuple(r) for r in getattr(queries, name)(spark, root).collect()]
    _, want = duck_rows(root, QUERY_SQL[name])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        extra, missing = diff([g], [w])
        assert not extra and not missing, (g, w)
