"""A hand-computed case for boundaries, ties and reloads, on both the plain and the split-key plans."""

import math

import pytest

from fixtures import BASE, hand_case, write_tables
from pageworth.config import DEFAULT
from pageworth.operators.attribution import monetized_visit_counts
from pageworth.plans import queries
from pageworth.plans.pipeline import PageValuePipeline

PLANS = {
    "plain": DEFAULT.but(min_visits=0),
    # every user is heavy and gets one-second buckets: exercises the split scans and joins
    "split": DEFAULT.but(min_visits=0, heavy_rows=0, coarse_bucket_seconds=7),
}


@pytest.fixture(scope="module")
def hand_root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")), hand_case())


@pytest.mark.parametrize("plan", sorted(PLANS))
def test_timeline_and_values(spark, hand_root, plan):
    p = PageValuePipeline(spark, hand_root, PLANS[plan])
    timeline = p.timeline.collect()
    assert len(timeline) == 8
    viewed = queries._with_page_views(p.timeline).collect()
    assert len(viewed) == 7
    scored = {(r.visit_id, r.event_time - BASE): r.pre_cpm for r in p.scored.collect() if r.event == "access"}
    assert scored == {(1, 40): pytest.approx(5.0), (1, 130): pytest.approx(5.0),
                      (1, 150): pytest.approx(2.0), (2, 120): 0.0}
    stats = {(r.page_type, r.page_id): r for r in p.stats.collect()}
    assert set(stats) == {(1, "1"), (2, "7")}
    assert stats[(1, "1")].cpm == pytest.approx(1.75)
    assert stats[(1, "1")].n == 2
    assert stats[(1, "1")].sd == pytest.approx(2.474874, abs=1e-6)
    assert stats[(2, "7")].cpm == pytest.approx(5.0)
    assert stats[(2, "7")].n == 1
    assert stats[(2, "7")].sd is None
    gtz = {(r.page_type, r.page_id): r.n_gtz for r in monetized_visit_counts(p.values).collect()}
    assert gtz == {(1, "1"): 1, (2, "7"): 1}


@pytest.mark.parametrize("plan", sorted(PLANS))
def test_reloads(spark, hand_root, plan):
    p = PageValuePipeline(spark, hand_root, PLANS[plan])
    kept = sorted((r.user_id, r.access_time - BASE) for r in p.deduplicated.collect())
    assert kept == [("u1", 39), ("u1", 40), ("u1", 130), ("u1", 150), ("u2", 120), ("u2", 200)]


def test_unattributed_and_coverage(spark, hand_root):
    outside = queries.unattributed_clicks(spark, hand_root).collect()
    # cpc at 90 (before the visit) and at 200 (on the exclusive end), both of u1
    assert [(r.kind, r.clicks, r.revenue) for r in outside] == [("cpc", 2, pytest.approx(60.0))]
    empty = {r.visit_id: r for r in queries.visits_without_views(spark, hand_root).collect()}
    assert set(empty) == {3, 4}
    assert (empty[3].cpc_clicks, empty[3].cpa_clicks, empty[3].revenue) == (1, 0, pytest.approx(3.0))
    assert (empty[4].cpc_clicks, empty[4].revenue) == (0, 0.0)


def test_report_on_hand_case(spark, hand_root):
    rows = queries.page_value_report(spark, hand_root, min_visits=1).collect()
    assert [(r.page_type, r.page_id) for r in rows] == [(1, "1")]
    r = rows[0]
    # two values, 3.5 and 0: every replicate mean is 0, 1.75 or 3.5
    assert r.left_border <= r.bootstrap_mean <= r.right_border
    assert 0.0 <= r.left_border and r.right_border <= 3.5
    assert not math.isnan(r.bootstrap_mean)
