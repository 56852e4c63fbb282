"""How page value jobs move their data: what is shuffled, sent and held must not outgrow the logs."""

import pytest

from fixtures import hand_case, write_tables
from pageworth.plans import queries
from pageworth.plans.pipeline import PageValuePipeline
from pageworth.plans.store import KeyedStore, RunManifest


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def tables(spark, tmp_path):
    return write_tables(spark, str(tmp_path / "tables"), hand_case())


@pytest.fixture
def no_small_tables(spark):
    """No table counts as small enough to be sent to every task, as with very many users."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_logs_are_not_shuffled_to_find_the_rows_of_many_users(spark, tables, no_small_tables):
    users = spark.createDataFrame([("u1",)], "user_id string")
    views = PageValuePipeline(spark, tables, users=users).access_views
    assert {r["user_id"] for r in views.collect()} == {"u1"}
    assert "Exchange hashpartitioning" not in plan_of(views)


def test_stored_timeline_has_no_request_texts(spark, tables):
    timeline = PageValuePipeline(spark, tables).stored_timeline
    assert timeline.count() > 0 and timeline.where("request is not null").isEmpty()
    assert not queries.downstream_revenue(spark, tables).where("request is not null").isEmpty()


def test_store_reads_its_last_run_without_a_shuffle(spark, tmp_path, no_small_tables):
    manifest = RunManifest(spark, str(tmp_path / "runs"))
    store = KeyedStore(spark, str(tmp_path / "rows"), ["k"], spark.createDataFrame([], "k string, v long").schema, manifest)

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "k string, v long")

    store.write(rows(("a", 1), ("b", 2)), rows(("a", 0), ("b", 0)), 1)
    assert store.current().count() == 0
    manifest.commit(1)
    assert sorted(map(tuple, store.current().collect())) == [("a", 1), ("b", 2)]
    assert "Exchange" not in plan_of(store.current())
    store.write(rows(("c", 3)), rows(("a", 0), ("c", 0)), 2)
    assert store.current().count() == 2
    assert sorted(map(tuple, store.current(staged=2).collect())) == [("b", 2), ("c", 3)]


def test_views_are_not_repeated_for_each_lead(spark, tables):
    plan = plan_of(queries.lead_sensitivity(spark, tables)).split("== Initial Plan ==")[0]
    assert "visit_id" in plan and "keys=[lead" in plan
    assert not [line for line in plan.splitlines() if "keys=[lead" in line and "visit_id" in line]
