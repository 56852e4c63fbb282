"""Whitening against numpy's eigenvectors of the full covariance."""

import numpy as np
import pytest

from pageworth.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, x string, component int"


def embeddings_of(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 0) for i, v in vectors], SCHEMA)


@pytest.mark.parametrize("dimensions", [6, 80])
def test_components_equal_full_decomposition(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.standard_normal((900, dimensions)) * np.linspace(1.3, 1, dimensions) + 3
    usable = {i: v.astype(np.float32).tolist() for i, v in enumerate(vectors)}
    usable |= {2_000 + i: usable[0] for i in range(300)}  # copies must not pull the components
    odd = [(5_000, None), (5_001, []), (5_002, [float("nan")] * dimensions), (5_003, [None] * dimensions),
           (5_004, [float("inf")] + [0.0] * (dimensions - 1)), (5_005, [1.0]), (0, usable[0])]
    rows = whiten(embeddings_of(spark, [*usable.items(), *odd])).collect()
    assert len(rows) == 4 * (len(usable) + 1)

    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v in usable.items()}
    distinct = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    signs = {}
    for r in rows:
        k = r["component"] - 1
        expected = (x[r["vec_id"]] - sums / n) @ directions[:, k] / np.sqrt(values[k])
        sign = signs.setdefault(k, np.sign(expected * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * expected, abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == sum(int(d) ** 2 for d in n * x[r["vec_id"]] - sums)


def test_without_variance_there_are_no_components(spark):
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(embeddings_of(spark, vectors)).count() == 0
    line = whiten(embeddings_of(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0])])).collect()
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in line) == [(1, 1, 1.0), (2, 1, 1.0)]
