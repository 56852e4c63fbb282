"""Laws of the reconciliation and profile queries."""

import os

from pageworth.plans import jobs, queries
from pageworth.sources.sinks import read_delimited


def test_revenue_shares_are_nested(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    for r in queries.attributed_revenue_share(spark, root).collect():
        assert r.viewed_visit_revenue <= r.in_visit_revenue + 1e-9
        assert r.in_visit_revenue <= r.revenue + 1e-9
        assert r.viewed_share is None or 0.0 <= r.viewed_share <= 1.0 + 1e-12


def test_entry_split_covers_every_visit(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    stats = {(r.page_type, r.page_id): r.n for r in queries.page_value_stats(spark, root).collect()}
    split = queries.page_value_by_entry_page(spark, root).collect()
    assert len(split) == len(stats)
    for r in split:
        assert r.n_entry + r.n_other == stats[(r.page_type, r.page_id)]


def test_duration_bands_cover_clean_visits(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    bands = queries.visit_duration_profile(spark, root).collect()
    clean = queries.clean_visits(spark, root).where("visit_duration >= 0").count()
    assert sum(r.visits for r in bands) == clean
    assert all(r.visits_with_views <= r.visits for r in bands)


def test_steps_cover_all_views_but_the_first_of_each_visit(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    views = queries.visit_timeline(spark, root).where("event = 'access'")
    steps = queries.page_transition_values(spark, root).collect()
    assert sum(r.steps for r in steps) == views.count() - views.select("visit_id").distinct().count()
    assert all((r.from_type, r.from_id) != (r.to_type, r.to_id) for r in steps)


def test_intervals_narrow_with_the_sample_size(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    stats = {(r.page_type, r.page_id): r for r in queries.page_value_stats(spark, root).collect()}
    rows = queries.interval_by_sample_size(spark, root, sizes=(100, 10_000), min_visits=50).collect()
    assert rows and {r.sample_size for r in rows} == {100, 10_000}
    for r in rows:
        page = stats[(r.page_type, r.page_id)]
        error = page.sd * ((page.n - 1) / page.n) ** 0.5 / r.sample_size ** 0.5
        assert r.n == page.n
        assert abs(r.bootstrap_mean - page.cpm) <= 0.25 * error
        assert abs(r.right_border - r.left_border - 2 * 1.96 * error) <= 1.5 * error


def test_reliable_report_equals_the_precision_of_its_pages(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    jobs.run_reliable_page_report(spark, root, str(tmp_path), min_visits=20, level=0.9)
    got = read_delimited(spark, f"{tmp_path}/reliable", jobs.REPORT_SCHEMA + ", pvalue double", ",", header=True).collect()
    want = queries.supported_page_precision(spark, root, min_visits=20, level=0.9).where("reliable").collect()
    assert got and {(r.page_type, r.page_id, r.n) for r in got} == {(r.page_type, r.page_id, r.n) for r in want}
    assert all(r.left_border <= r.bootstrap_mean <= r.right_border for r in got)


def test_reload_removal_shuffles_the_views_once(spark, data_dir):
    views = queries.deduplicated_views(spark, os.path.join(data_dir, "sf0.001"))
    views.collect()
    plan = views._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_COL" in line]
    assert len(shuffles) == 2 and sum("ReusedExchange" in line for line in shuffles) == 1
