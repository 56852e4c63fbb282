"""Queries with random or approximate output, checked against exact brute force on the sample tables."""

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from sql_compare import diff
from pageworth.plans import queries


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_page_visitors_error_bound(spark, sf001):
    got = {(r.page_type, r.page_id): r for r in queries.approx_page_visitors(spark, sf001).collect()}
    exact = defaultdict(set)
    views = defaultdict(int)
    for r in queries.deduplicated_views(spark, sf001).collect():
        exact[(r.page_type, r.page_id)].add(r.user_id)
        views[(r.page_type, r.page_id)] += 1
    assert set(got) == set(exact)
    for key, users in exact.items():
        n = len(users)
        assert got[key].views == views[key]
        if n < 100:
            assert got[key].visitors == n
        else:
            assert abs(got[key].visitors - n) <= 0.06 * n


def test_approx_value_quantiles_rank_bound(spark, sf001):
    values = defaultdict(list)
    for r in queries.visit_page_value(spark, sf001).collect():
        values[(r.page_type, r.page_id)].append(r.cpm_visit)
    for r in queries.approx_value_quantiles(spark, sf001).collect():
        vals = sorted(values[(r.page_type, r.page_id)])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n < 100:
                assert got == vals[max(1, math.ceil(q * n)) - 1]
            else:
                lo = sum(v < got for v in vals) + 1
                hi = sum(v <= got for v in vals)
                assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _t_tail_series(t: float, df: int) -> float:
    """Two-sided Student-t tail for integer degrees of freedom by the finite series."""
    theta = math.atan(abs(t) / math.sqrt(df))
    s, c = math.sin(theta), math.cos(theta)
    if df % 2 == 1:
        total, term = 0.0, c
        if df > 1:
            total = term
            for k in range(1, (df - 3) // 2 + 1):
                term *= c * c * (2 * k) / (2 * k + 1)
                total += term
        a = (2 / math.pi) * (theta + s * total) if df > 1 else (2 / math.pi) * theta
    else:
        total, term = 1.0, 1.0
        for k in range(1, (df - 2) // 2 + 1):
            term *= c * c * (2 * k - 1) / (2 * k)
            total += term
        a = s * total
    return 1.0 - a


def test_precision_pvalues_against_series(spark, data_dir):
    rows = queries.precision_pvalues(spark, os.path.join(data_dir, "sf0.001")).collect()
    assert rows
    for r in rows:
        if r.sd == 0:
            assert r.pvalue == 0.0
        elif r.sd is None or r.n < 2:
            assert r.pvalue is None
        elif r.n <= 400:
            t = 0.1 * r.cpm_avg / (r.sd / math.sqrt(r.n))
            assert r.pvalue == pytest.approx(_t_tail_series(t, r.n - 1), rel=1e-6, abs=1e-12)


def _check_interval(vals, bmean, left, right):
    v = np.array(vals)
    mu, s, m = v.mean(), v.std(), min(50000, len(v))
    assert v.min() <= left <= bmean <= right <= v.max()
    if m >= 100:
        half = s / math.sqrt(m)
        assert abs(bmean - mu) <= 0.25 * half
        assert abs(left - (mu - 1.96 * half)) <= 0.5 * half
        assert abs(right - (mu + 1.96 * half)) <= 0.5 * half


def test_page_value_report_interval(spark, sf001):
    values = defaultdict(list)
    for r in queries.visit_page_value(spark, sf001).collect():
        values[(r.page_type, r.page_id)].append(r.cpm_visit)
    report = queries.page_value_report(spark, sf001, min_visits=100).collect()
    assert report
    for r in report:
        vals = values[(r.page_type, r.page_id)]
        assert r.n == len(vals) and r.cpm == pytest.approx(np.mean(vals))
        _check_interval(vals, r.bootstrap_mean, r.left_border, r.right_border)
    # one seed, same output; doubles summed by Spark may differ in the last bits between runs
    again = queries.page_value_report(spark, sf001, min_visits=100).collect()
    extra, missing = diff([tuple(r) for r in again], [tuple(r) for r in report], rel=1e-12)
    assert not extra and not missing


def test_bootstrap_means_spread(spark, sf001):
    values = defaultdict(list)
    for r in queries.visit_page_value(spark, sf001).collect():
        values[(r.page_type, r.page_id)].append(r.cpm_visit)
    means = defaultdict(list)
    for r in queries.bootstrap_means(spark, sf001, min_visits=100).collect():
        means[(r.page_type, r.page_id)].append(r.mean)
    assert means
    for key, ms in means.items():
        v = np.array(values[key])
        m = min(50000, len(v))
        ms = np.array(ms)
        assert len(ms) == 1000
        assert abs(ms.mean() - v.mean()) <= 5 * v.std() / math.sqrt(1000 * m)
        assert np.std(ms, ddof=1) == pytest.approx(v.std() / math.sqrt(m), rel=0.15)
        assert v.min() <= ms.min() and ms.max() <= v.max()


def test_bootstrap_sample_file(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    parsed = queries.parsed_sample_lines(spark, root).collect()
    got = queries.bootstrap_sample_file(spark, root).collect()
    assert len(got) == len(parsed)
    by_fields = defaultdict(list)
    for p in parsed:
        by_fields[(p.page_type, p.page_id, p.cpm, p.n, p.sd)].append(p.cpms)
    for r in got:
        lists = by_fields[(r.page_type, r.page_id, r.cpm, r.n, r.sd)]
        assert lists
        vals = lists[0]
        if not vals:
            assert r.bootstrap_mean is None and r.left_border is None and r.right_border is None
        else:
            _check_interval(vals, r.bootstrap_mean, r.left_border, r.right_border)
