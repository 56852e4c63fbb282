"""Whitening of embeddings: principal components by Chebyshev-filtered subspace iteration.

The covariance is never formed.  A pass over the stored vectors multiplies it
with a narrow block of directions; each task adds up its share.  A polynomial of
such passes damps the part of the spectrum that is not wanted, QR keeps the
directions independent, and a Rayleigh-Ritz step turns them into eigenvectors.
This repeats until their residuals certify them.

Entries are fixed-point numbers, so sums over any number of rows are exact and
do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.session import stored

#: Entries are cut to multiples of one part in so many.
SCALE = 256
#: Passes in one polynomial.
DEGREE = 12
#: Directions carried beside the wanted ones; more of them part the wanted spectrum better from the rest.
GUARD = 28
#: Residual of an eigenvector, relative to the largest eigenvalue, that certifies it.
TOLERANCE = 1e-13
ITERATIONS = 60


def vector_matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column, all of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, share: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all vectors of an array that ``share`` computes from some of them; tasks add up their own first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(share(vector_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        cells = np.ravel(total) if np.ndim(total) else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells).cast(
            pa.int64() if kind == "long" else pa.float64())], ["cell", "value"])

    cells = vectors.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in cells.orderBy("cell").collect()])  # the size of the array, whatever the rows


class Covariance:
    """Covariance of stored vectors as an operator on blocks of directions."""

    def __init__(self, vectors: DataFrame, n: int, sums: np.ndarray) -> None:
        self.vectors, self.n, self.mean = vectors, n, sums / n

    def times(self, block: np.ndarray) -> np.ndarray:
        """The covariance times ``block``, centred before multiplying."""
        mean = self.mean

        def share(x: np.ndarray) -> np.ndarray:
            return (x - mean).T @ ((x - mean) @ block)

        return summed(self.vectors, share).reshape(block.shape) / self.n

    def trace(self) -> float:
        mean = self.mean
        return float(summed(self.vectors, lambda x: np.array([((x - mean) ** 2).sum()]))[0] / self.n)


def filtered(covariance: Covariance, block: np.ndarray, low: float, cut: float, top: float) -> np.ndarray:
    """Chebyshev polynomial of the covariance times ``block``: small between ``low`` and ``cut``, 1 at ``top``."""
    half, middle = (cut - low) / 2, (cut + low) / 2
    scale = first = half / (top - middle)
    before, now = block, (covariance.times(block) - middle * block) * scale / half
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, 2 * following / half * (covariance.times(now) - middle * now) - scale * following * before
        scale = following
    return now


def leading_components(covariance: Covariance, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors as columns, without those that vanish."""
    width = min(dimensions, wanted + GUARD)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((dimensions, width)))[0]
    best = np.inf
    for _ in range(ITERATIONS):
        image = covariance.times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        if values[0] <= 0:
            return np.zeros(0), np.zeros((dimensions, 0))
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max() / values[0]
        # rounding sets a floor: a small residual that stops falling is as good as it gets
        if residual <= TOLERANCE or width == dimensions or best <= 1e3 * TOLERANCE and residual > best / 2:
            kept = values[:wanted] > values[0] * dimensions * np.finfo(float).eps
            return values[:wanted][kept], block[:, :wanted][:, kept]
        best = min(best, residual)
        block = np.linalg.qr(filtered(covariance, block, 0.0, values[-1], values[0]))[0] if values[-1] > 0 else np.linalg.qr(image)[0]
    raise ArithmeticError(f"components not certified after {ITERATIONS} iterations: residual {best:.1e}")


def fixed_point_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The key and its vector as whole numbers ``x``; rows without a complete, finite vector are left out."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(finite)
            .select(key, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("x")))


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Project every vector on the leading principal components, each scaled to variance 1.

    Reads ``vec_id`` and ``embedding``; other columns are ignored.  Rows whose
    vector is null, empty or holds null or non-finite entries are left out, and
    so are vectors of another length than most.  The components are fitted to
    the distinct vectors, so copies do not pull them; repeated rows are returned
    as often as they occur.  Without variance there are no components and no
    rows.

    Returns a row for each vector and component: vec_id, component (from 1), n
    (distinct vectors), deviation (squared distance from the mean, times n
    squared; null where it exceeds a long), whitened, explained (share of the
    variance) and identity_error (how far the whitened covariance is from the
    identity, at most).
    """
    rows = fixed_point_vectors(embeddings)
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    dimensions = lengths["size"] if lengths else 0
    rows = stored(rows.where(F.size("x") == dimensions), "fixed-point-vectors")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    *sums, n = summed(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long").tolist() or [0]
    sums = np.array(sums, np.int64)
    values, directions, explained, error = np.zeros(0), np.zeros((dimensions, 0)), np.zeros(0), 0.0
    if n > 1:
        covariance = Covariance(distinct, n, sums)
        values, directions = leading_components(covariance, dimensions, min(components, dimensions))
    if len(values):
        whitened = directions / np.sqrt(values)
        explained, error = values / covariance.trace(), float(np.abs(whitened.T @ covariance.times(whitened) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = vector_matrix(batch.column(1))
            scores = (x - sums / n) @ directions / np.sqrt(values)
            away = n * x.astype(float) - sums
            fits = (away * away).sum(axis=1) < 2.0 ** 62
            deviation = np.zeros(len(x), np.int64)
            deviation[fits] = ((n * x[fits] - sums) ** 2).sum(axis=1)
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(ids), n)),
                 pa.array(np.repeat(deviation, count), mask=np.repeat(~fits, count)), pa.array(scores.ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(ids), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(project, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")
