"""Edge cases of the page-value jobs on small rows made up for the tests."""

import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fixtures import BASE, DAY, hand_case, moscow_text, write_tables
from pageworth.functions.student_t import two_sided_t_pvalue
from pageworth.operators import attach as att
from pageworth.operators.attribution import downstream_revenue
from pageworth.operators.bootstrap import bootstrap_replicate_means
from pageworth.operators.quality import log_day_profile
from pageworth.operators.reloads import drop_reloads
from pageworth.operators.skew import PARTS, heavy_users, ordered_bucket, point_bucket, with_bucket_size, with_span
from pageworth.plans import jobs, queries
from pageworth.plans.incremental import PageValueState, refresh_days
from pageworth.plans.pipeline import PageValuePipeline
from pageworth.session import checkpoint_root
from pageworth.sources.sinks import read_delimited, write_delimited
from pageworth.sources.text import parse_sample_lines


def test_text_reads_back_unchanged(spark, tmp_path):
    texts = [" 5 ", "\\N", "\\\\N", "a\rb", "a\nb", "\n", "a\r\nb\n", "\"\n,\t", 'say "x"', "tab\tin", "", None, "a,b", "\\"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    for sep, header in (("\t", False), (",", True)):
        write_delimited(df, str(tmp_path / "out"), sep, header)
        back = read_delimited(spark, str(tmp_path / "out"), df.schema, sep, header)
        assert dict(map(tuple, back.collect())) == dict(enumerate(texts))


def test_short_sample_line_gives_nulls(spark):
    row = parse_sample_lines(spark.createDataFrame([("1\t5",)], "line string")).first()
    assert (row.page_type, row.page_id, row.cpm, row.cpms) == (1, "5", None, None)


@pytest.mark.parametrize("seconds", [3600, 20])
def test_burst_is_split_into_buckets(spark, seconds):
    burst = spark.range(1_000_000).select(
        F.lit("u").alias("user_id"), (F.lit(BASE) + F.col("id") % seconds).alias("t"), "id",
        (F.col("id") % 7 + 1).cast("int").alias("page_type"), F.hash("id").cast("string").alias("page_id"))
    rows = burst.unionByName(burst.limit(1).withColumn("t", F.lit(BASE - 30 * 86400)))
    heavy = heavy_users([with_span(rows, "t")], 20_000, 86_400)
    bucketed = with_bucket_size(rows, heavy, 86_400)
    joined = bucketed.groupBy(point_bucket(F.col("t")), F.pmod(F.xxhash64("id"), F.col(PARTS))).count()
    scanned = bucketed.groupBy(ordered_bucket(F.col("t"), F.col("page_type"), F.col("page_id"))).count()
    assert joined.agg(F.max("count")).first()[0] <= 22_000
    assert scanned.agg(F.max("count")).first()[0] <= 22_000


def test_burst_gives_the_same_result_as_one_bucket(spark):
    """Reloads, attachment and running sums of a visitor with hundreds of events in two seconds."""
    rng = random.Random(4)
    views = spark.createDataFrame([("u", None if i % 50 == 0 else BASE + rng.randint(0, 2), f"/{i % 3}", rng.choice([1, 2, 7]), rng.choice(["1", "12", "9", "é"]))
                                   for i in range(600)], "user_id string, access_time long, request string, page_type int, page_id string")
    clicks = spark.createDataFrame([("u", BASE + rng.randint(0, 3), float(i % 5)) for i in range(300)],
                                   "user_id string, click_time long, price double")
    visits = spark.createDataFrame([(i, BASE - 5 + i, 1 + 3 * i, "u", "2016-11-20") for i in range(6)],
                                   "visit_id long, visit_start_time long, visit_duration long, user_id string, visit_day string")
    results = []
    for target in (20, 1_000_000):
        heavy = heavy_users([with_span(views.withColumnRenamed("access_time", "t"), "t")], target, 86_400)
        assert heavy.count() == (target == 20)
        kept = drop_reloads(views, heavy)
        events = att.union_events([att.page_view_events(kept), att.click_events(clicks, att.CPC_CLICK)])
        timeline = att.attach_events(visits, events, heavy, 60)
        outside = att.events_outside_visits(visits, events, heavy, 60)
        scored = downstream_revenue(timeline, heavy)
        results.append([sorted(map(repr, f.collect())) for f in (kept, scored, outside)])
    assert results[0] == results[1] and all(results[0])


@pytest.mark.parametrize("value", [0.1, 1.35])
def test_constant_sample_has_constant_means(spark, value):
    values = spark.range(450).select(F.lit(1).alias("k"), F.lit(value).alias("v"), F.lit(450).alias("n"), "id",
                                     F.lit(7).cast("long").alias("s"))
    for size in (None, 1000):
        means = bootstrap_replicate_means(values, ["k"], value_col="v", size_col="n", unit_col="id", seed_col="s",
                                          replicates=50, block_rows=100, sample_size=size)
        assert {r["mean"] for r in means.collect()} == {value}


def test_t_tail_for_few_and_very_many_degrees_of_freedom():
    got = two_sided_t_pvalue([0.0, 1.0, 12.706204736432095, 0.001], [5, 1, 1, 1e10])
    assert got == pytest.approx([1.0, 0.5, 0.05, 0.999202116], rel=1e-8)


def test_replayed_run_does_not_bring_values_back(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path / "tables"), hand_case())
    store = refresh_days(spark, tables, str(tmp_path / "state"), ["2016-11-20"])
    assert store.page_stats().count() > 0
    empty = write_tables(spark, str(tmp_path / "later"), {**hand_case(), "access_log": []})
    users = spark.createDataFrame([("u1",), ("u2",), ("u3",)], "user_id string")
    run = store.manifest.new_run()
    for _ in range(2):  # the second time as a restarted stream replays its last batch
        store = PageValueState(spark, str(tmp_path / "state"))
        pinned = store.pin_users(users, run)
        store.merge_users(PageValuePipeline(spark, empty, users=pinned), pinned, run)
        assert store.page_stats().count() == 0


def test_report_file_can_be_screened(spark, tmp_path):
    report = spark.createDataFrame([(1, "5", 10.0, 10_000, 1.0, 9.0), (1, "6", 10.0, 2, 50.0, 9.0)],
                                   "page_type int, page_id string, cpm double, n long, sd double, left_border double")
    write_delimited(report, str(tmp_path / "report"), ",", header=True)
    jobs.run_precision_screen(spark, "", str(tmp_path / "out"), "cpm", stats_csv=str(tmp_path / "report"))
    kept = spark.read.option("header", "true").csv(str(tmp_path / "out")).collect()
    assert [(r["page_id"], r["cpm"]) for r in kept] == [("5", "10.0")]


def test_entry_page_is_the_page_that_opened_the_visit(spark, tmp_path):
    views = [(DAY, moscow_text(t), request, "u", "200") for t, request in ((10, "/product/1"), (110, "/product/1"), (120, "/product/2"))]
    tables = write_tables(spark, str(tmp_path), {
        "visits": [(1, DAY, BASE + 100, 100, "u"), (2, DAY, BASE + 500, -5, "u")], "access_log": views,
        "cpc_clicks": [(DAY, moscow_text(150), "u", 10.0, 0, 1)], "cpa_clicks": []})
    pages = {r["page_id"]: r for r in queries.page_value_by_entry_page(spark, tables).collect()}
    assert pages["2"]["n_entry"] == 0 and pages["2"]["n_other"] == 1
    profile = {r["band"]: r["visits"] for r in queries.visit_duration_profile(spark, tables).collect()}
    assert profile == {"1m-5m": 1, "negative": 1}


def test_queries_read_only_their_own_tables(spark, tmp_path):
    rows = hand_case()
    views = write_tables(spark, str(tmp_path / "views"), {"access_log": rows["access_log"]})
    assert queries.deduplicated_views(spark, views).count() > 0
    clicks = write_tables(spark, str(tmp_path / "clicks"), {k: rows[k] for k in ("visits", "cpa_clicks")})
    assert queries.attach_cpa_clicks(spark, clicks).count() > 0


def test_cluster_without_a_shared_checkpoint_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_day_profile_tells_null_from_values_in_other_columns(spark):
    rows = [(DAY, moscow_text(1), a, b) for a, b in (("x", None), (None, "x"), (None, "x"), ("", None), (None, None), (None, None))]
    log = spark.createDataFrame(rows, "day date, eventtime string, a string, b string")
    (got,) = log_day_profile({"log": log}).collect()
    assert (got["rows"], got["late_rows"], got["repeated_rows"]) == (6, 0, 2)
