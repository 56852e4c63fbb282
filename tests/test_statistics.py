"""Student-t tail, percentile interval and the distributed bootstrap."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pageworth.functions.student_t import two_sided_t_pvalue
from pageworth.operators.bootstrap import bootstrap_replicate_means, percentile_interval
from pageworth.operators.precision import precision_pvalues, reliable_pages


@pytest.mark.parametrize("t, df, p", [(1, 1, 0.5), (1, 2, 0.422650), (2, 10, 0.073388),
                                      (1, 99, 0.319748), (2, 1000, 0.045770)])
def test_known_t_values(t, df, p):
    assert two_sided_t_pvalue(np.array([t]), np.array([df]))[0] == pytest.approx(p, abs=1e-6)


def test_t_tail_against_integration():
    # brute force: integrate the t density numerically
    for t, df in [(0.3, 3), (2.5, 7), (4.0, 40)]:
        xs = np.linspace(abs(t), 200.0, 2_000_001)
        c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
        dens = c * (1 + xs * xs / df) ** (-(df + 1) / 2)
        tail = np.trapezoid(dens, xs)
        assert two_sided_t_pvalue(np.array([t]), np.array([df]))[0] == pytest.approx(2 * tail, rel=1e-5)


def test_precision_pvalues_edge_rows(spark):
    rows = [(1, "a", 5.88478017179, 35, 0.407445724956),  # t = 8.544654
            (1, "b", 2.0, 10, 0.0),                      # zero deviation
            (1, "c", 2.0, 1, None),                      # one visit
            (1, "d", 2.0, 5, None),                      # unknown deviation
            (1, "e", 0.0, 50, 1.0)]                      # zero mean: t = 0
    df = spark.createDataFrame(rows, "page_type int, page_id string, cpm_avg double, n bigint, sd double")
    got = {r.page_id: r.pvalue for r in precision_pvalues(df).collect()}
    assert got["a"] == pytest.approx(5.56e-10, rel=1e-2)
    assert got["b"] == 0.0
    assert got["c"] is None and got["d"] is None
    assert got["e"] == pytest.approx(1.0)
    kept = sorted(r.page_id for r in reliable_pages(precision_pvalues(df)).collect())
    assert kept == ["a", "b"]


def test_percentile_interval_interpolates(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 4, 8)], "g int, mean double")
    r = percentile_interval(df, ["g"]).collect()[0]
    assert (r.bootstrap_mean, r.left_border, r.right_border) == pytest.approx((3.0, 1.075, 7.7))


def _values(spark, groups):
    rows = [(g, i, float(v), len(vals)) for g, vals in groups.items() for i, v in enumerate(vals)]
    return (spark.createDataFrame(rows, "g string, unit long, v double, n long")
            .withColumn("seedkey", F.xxhash64("g")))


def _means(values, **kw):
    return bootstrap_replicate_means(values, ["g"], value_col="v", size_col="n", unit_col="unit",
                                     seed_col="seedkey", **kw)


def test_bootstrap_within_tolerance_and_deterministic(spark):
    rng = random.Random(7)
    groups = {
        "skewed": [0.0] * 300 + [rng.expovariate(0.2) for _ in range(150)],
        "normal": [rng.gauss(10, 2) for _ in range(400)],
        "const": [3.0] * 120,
        "single": [4.2],
    }
    values = _values(spark, groups)
    # small blocks force the multinomial split of the draws over several blocks
    for block_rows in (1_000_000, 37):
        means = _means(values, replicates=1000, block_rows=block_rows)
        by_group = {}
        for r in means.collect():
            by_group.setdefault(r.g, []).append(r.mean)
        for g, vals in groups.items():
            got = np.array(by_group[g])
            assert len(got) == 1000
            mu, s, m = np.mean(vals), np.std(vals), len(vals)
            assert got.min() >= min(vals) - 1e-9 and got.max() <= max(vals) + 1e-9
            assert abs(got.mean() - mu) <= 5 * s / math.sqrt(1000 * m) + 1e-12
            if s > 0:
                assert np.std(got, ddof=1) == pytest.approx(s / math.sqrt(m), rel=0.15)
        interval = {r.g: r for r in percentile_interval(means, ["g"]).collect()}
        assert interval["const"].left_border == interval["const"].right_border == 3.0
        for g, vals in groups.items():
            r = interval[g]
            assert min(vals) <= r.left_border <= r.bootstrap_mean <= r.right_border <= max(vals)
    # the same seed gives the same replicates under another partitioning
    a = sorted(tuple(r) for r in _means(values, replicates=50).collect())
    b = sorted(tuple(r) for r in _means(values.repartition(5), replicates=50).collect())
    assert a == b


def test_bootstrap_caps_draws(spark):
    vals = [float(i % 10) for i in range(500)]
    means = _means(_values(spark, {"g": vals}), replicates=400, max_draws=50)
    got = np.array([r.mean for r in means.collect()])
    # with only 50 draws a replicate's spread is that of a 50-value mean
    assert np.std(got, ddof=1) == pytest.approx(np.std(vals) / math.sqrt(50), rel=0.15)


def test_draws_of_few_values_are_counted_not_made(spark):
    """A thousand samples of a billion draws each: their means vary as they should, and they end."""
    values = spark.range(900).selectExpr("'a' AS g", "CAST(id % 3 AS double) AS v", "id AS unit", "900L AS n", "7L AS s")
    means = bootstrap_replicate_means(values, ["g"], value_col="v", size_col="n", unit_col="unit", seed_col="s", sample_size=10**9)
    got = means.selectExpr("avg(mean) AS mean", "stddev(mean) AS sd", "count(*) AS n").first()
    error = (2 / 3) ** 0.5 / 10**4.5
    assert got["n"] == 1000
    assert abs(got["mean"] - 1) < error / 4
    assert got["sd"] == pytest.approx(error, rel=0.15)


def test_bootstrap_tasks_get_equal_values_and_block_sizes_once(spark, monkeypatch):
    values = spark.range(5000).selectExpr("'a' AS g", "CAST(id % 10 AS double) AS v", "id AS unit", "5000L AS n", "7L AS s")
    grouped, given = type(values.groupBy("g")), []
    apply = grouped.applyInPandas
    monkeypatch.setattr(grouped, "applyInPandas", lambda self, *args, **more: given.append(self._df) or apply(self, *args, **more))
    bootstrap_replicate_means(values, ["g"], value_col="v", size_col="n", unit_col="unit", seed_col="s", block_rows=1000)
    rows = given[0].selectExpr("count(*) AS rows", "count(_sizes) AS sizes").first()
    assert (rows["rows"], rows["sizes"]) == (5 * 10 + 5, 5)
