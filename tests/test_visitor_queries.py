"""Visitor and comparison queries against their SQL, brute force and their own laws."""

import itertools
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from pageworth.functions.binomial import log_upper_tail
from pageworth.operators.beats import regular_visitors, request_gaps
from pageworth.plans.visitor_sql import VISITOR_SQL
from sql_compare import diff, duck_rows


def assert_same(df, root, sql):
    cols, expected = duck_rows(root, sql)
    assert df.columns == cols
    extra, missing = diff([tuple(r) for r in df.collect()], expected)
    assert not extra and not missing, (extra[:3], missing[:3])
    return len(expected)


def test_log_tail_equals_sum_of_all_terms():
    cases = [(k, n, p) for n in (1, 2, 7, 40) for k in range(n + 1) for p in (1 / 3, 1 / 11)]
    expected = [math.log(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k, n + 1))) for k, n, p in cases]
    assert log_upper_tail(*zip(*cases)) == pytest.approx(expected, rel=1e-9, abs=1e-12)
    assert log_upper_tail([10**5], [10**5], [1 / 11])[0] == pytest.approx(-(10**5) * math.log(11))


def test_regular_visitors(spark):
    beat = [("machine", 1000 + 60 * i) for i in range(40)]
    rng = np.random.default_rng(2)
    people = [(f"p{u}", int(t)) for u in range(30) for t in np.cumsum(rng.integers(1, 200, 40))]
    rows = [*beat, *beat[:5], *people, ("single", 5), ("machine", None)]
    got = {r["user_id"]: r for r in regular_visitors(spark.createDataFrame(rows, "user_id string, time long")).collect()}
    assert [u for u, r in got.items() if r["machine"]] == ["machine"]
    assert got["machine"]["period"] == 60 and got["machine"]["requests"] == 40 and "single" not in got

    times = defaultdict(set)
    for user, time in people:
        times[user].add(time)
    for user, seconds in times.items():
        gaps = Counter(b - a for a, b in itertools.pairwise(sorted(seconds)))
        tests = []
        for gap in (g for g in gaps if g >= 2):
            w = min(5, gap - 1)
            near, p = sum(c for g, c in gaps.items() if abs(g - gap) <= w), 1 / (2 * w + 1)
            tail = sum(math.comb(near, i) * p**i * (1 - p) ** (near - i) for i in range(gaps[gap], near + 1))
            tests.append((round(math.log(tail), 9), gap, tail))
        assert (got[user]["period"], got[user]["requests"]) == (min(tests)[1], len(seconds))
        assert got[user]["pvalue"] == pytest.approx(min(tests)[2])


def test_gaps_are_compared_apart_from_sorting_times(spark):
    gaps = request_gaps(spark.createDataFrame([("a", t) for t in (5, 5, 7, 9, 20)] + [("b", 1), ("b", None)], "user_id string, time long"))
    assert sorted(map(tuple, gaps.collect())) == [("a", 2, 2), ("a", 11, 1)]
    assert "Window" not in gaps._jdf.queryExecution().executedPlan().toString()
