"""Distributed percentile bootstrap of a group mean.

For each group of ``n`` values, ``replicates`` resamples of ``m = min(n,
max_draws)`` values are drawn uniformly with replacement and averaged; the
interval is the 2.5th/97.5th percentile of those means and the centre their
median.

Plan.  Draws never become rows.  A group's values are spread over blocks of
at most about ``block_rows`` values (by a hash of a stable unit id).  A
replicate's ``m`` draws are split over the blocks with a multinomial on the
block sizes, which is exactly how ``m`` uniform draws from the whole group
fall into the blocks; every block task rebuilds that split from the group's
seed and the short list of block sizes, draws its own share locally with
NumPy and returns one partial sum per replicate.  Only the values (once),
the block sizes and the partial sums are shuffled, and no task holds more
than one block.  Randomness is seeded from (seed, group hash, block), and
values are sorted inside their block, so the output is the same on every run
and under any partitioning.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pageworth.session import checkpoint_root

# Python workers receive this module's functions by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MASK64 = (1 << 64) - 1
# Replicates drawn per NumPy call, so that memory stays bounded for big samples.
_DRAWS_PER_CALL = 4_000_000
# Draws that take as long as the count of one value among them, about.
_DRAWS_PER_COUNT = 10


def _schema(df: DataFrame, keys: list[str], extra: list[tuple[str, T.DataType]]) -> T.StructType:
    fields = [df.schema[k] for k in keys]
    return T.StructType(fields + [T.StructField(n, t) for n, t in extra])


def _sums_of_draws(rng: np.random.Generator, v: np.ndarray, copies: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """For each entry of ``draws``, the sum of that many uniform draws from values ``v`` that occur ``copies`` times.

    The most frequent value (of page values, mostly 0) is not drawn one by one: how often it comes up is one binomial
    number.  Where far fewer values than draws are left, neither are the others.
    """
    top = int(copies.argmax())
    size, often, usual = int(copies.sum()), int(copies[top]), v[top]
    v, copies = np.delete(v, top), np.delete(copies, top)
    others = rng.binomial(draws, 1 - often / size)
    sums = (draws - others) * usual
    if not len(v):
        return sums
    by_count = len(v) * _DRAWS_PER_COUNT < others.mean()
    shares, rows = copies / copies.sum(), None if by_count else np.repeat(v, copies)
    i = 0
    while i < len(draws):
        j, total = i, 0
        while j < len(draws) and (j == i or total + others[j] <= _DRAWS_PER_CALL):
            total += int(others[j])
            j += 1
        if by_count:
            sums[i:j] += rng.multinomial(others[i:j], shares) @ v
        elif total:
            picked = rows[rng.integers(0, len(rows), size=total, dtype=np.int32)]
            some = np.flatnonzero(others[i:j])
            sums[i + some] += np.add.reduceat(picked, (np.cumsum(others[i:j]) - others[i:j])[some])
        i = j
    return sums


def bootstrap_replicate_means(values: DataFrame, keys: list[str], *, value_col: str, size_col: str,
                              unit_col: str, seed_col: str, replicates: int = 1000,
                              max_draws: int = 50_000, seed: int = 1234,
                              block_rows: int = 1_000_000, sample_size: int | None = None) -> DataFrame:
    """Replicate means per group: columns ``keys + [replicate, mean]``.

    Each replicate draws as many values as the group has, ``max_draws`` at
    most, or exactly ``sample_size`` where that is given.

    ``values`` holds one row per sample value with the group ``keys``, the
    group size ``size_col``, a ``unit_col`` that is distinct within the group
    (it picks the block) and ``seed_col``, a long derived from the group that
    seeds its random streams.
    """
    k_blocks = F.greatest(F.lit(1), F.ceil(F.col(size_col) / F.lit(int(block_rows))))
    # equal values of a block are one row with their number
    blocks = (values.select(
        *keys, F.col(value_col).cast("double").alias("_value"), F.col(seed_col).cast("long").alias("_seedkey"),
        F.pmod(F.xxhash64(F.col(unit_col)), k_blocks).cast("long").alias("_block"))
        .groupBy(*keys, "_seedkey", "_block", "_value").agg(F.count(F.lit(1)).alias("_copies")))

    # Per group, the sizes of all of its blocks (at most n / block_rows entries):
    # every block task needs them, in one row beside its values, to rebuild the group's split of the draws.
    sizes = (blocks.groupBy(*keys, "_block").agg(F.sum("_copies").alias("_nk"))
             .groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_block", "_nk"))).alias("_sizes")))
    staged = blocks.unionByName(sizes.select(*keys, F.explode("_sizes._block").alias("_block"), "_sizes"), allowMissingColumns=True)

    def draw(pdf: pd.DataFrame) -> pd.DataFrame:
        layout = pdf["_sizes"].dropna().iloc[0]
        # only the numbers are filtered and sorted: copies of whole rows, keys included, take far more memory
        is_value = pdf["_copies"].notna().to_numpy()
        first = pdf.iloc[int(is_value.argmax())]
        block = int(first["_block"])
        group_seed = int(first["_seedkey"]) & _MASK64
        block_ids = np.array([int(x["_block"]) for x in layout], dtype=np.int64)
        nk = np.array([int(x["_nk"]) for x in layout], dtype=np.int64)
        n = int(nk.sum())
        m = min(int(max_draws), n) if sample_size is None else int(sample_size)
        if len(nk) == 1:
            draws = np.full(replicates, m, dtype=np.int64)
        else:
            # the same matrix in every block task of the group: seeded by the group only
            split = np.random.default_rng([int(seed) & _MASK64, group_seed, 0])
            counts = split.multinomial(m, nk / nk.sum(), size=replicates)
            draws = counts[:, int(np.searchsorted(block_ids, block))]
        v, copies = pdf["_value"].to_numpy(dtype=float)[is_value], pdf["_copies"].to_numpy()[is_value].astype(np.int64)
        order = np.argsort(v)
        v, copies = v[order], copies[order]
        rng = np.random.default_rng([int(seed) & _MASK64, group_seed, 1, block & _MASK64])
        out = pd.DataFrame({k: [first[k]] * replicates for k in keys})
        out["_replicate"] = np.arange(replicates, dtype=np.int32)
        out["_sum"] = _sums_of_draws(rng, v, copies, draws)
        out["_m"] = m
        out["_low"], out["_high"] = v[0], v[-1]
        return out

    sums_schema = _schema(values, keys, [("_replicate", T.IntegerType()), ("_sum", T.DoubleType()),
                                         ("_m", T.LongType()), ("_low", T.DoubleType()), ("_high", T.DoubleType())])
    partial = staged.groupBy(*keys, "_block").applyInPandas(draw, schema=sums_schema)
    return (partial.groupBy(*keys, "_replicate")
            # rounding in the sums must not carry a mean out of the range of its values
            .agg(F.greatest(F.min("_low"), F.least(F.max("_high"), F.sum("_sum") / F.max("_m"))).alias("mean"))
            .withColumnRenamed("_replicate", "replicate"))


def percentile_interval(means: DataFrame, keys: list[str], alpha: float = 0.05,
                        value_col: str = "mean") -> DataFrame:
    """Median and ``alpha/2``, ``1 - alpha/2`` percentiles (linear interpolation) per group."""
    q = F.percentile(F.col(value_col), F.array(F.lit(0.5), F.lit(alpha / 2), F.lit(1 - alpha / 2)))
    return (means.groupBy(*keys).agg(q.alias("_q"))
            .select(*keys, F.col("_q")[0].alias("bootstrap_mean"),
                    F.col("_q")[1].alias("left_border"), F.col("_q")[2].alias("right_border")))


def bootstrap_sample_table(df: DataFrame, array_col: str, seed_col: str, *, replicates: int = 1000,
                           max_draws: int = 50_000, seed: int = 1234, alpha: float = 0.05,
                           block_rows: int = 1_000_000) -> DataFrame:
    """For rows that each hold a sample array: drop the array, append the bootstrap interval.

    Every other column passes through unchanged and repeated rows stay
    separate rows.  ``seed_col`` (a long, e.g. a hash of the row's text) seeds
    each row's resampling, so the result does not depend on partitioning.  An
    empty array gives NULL for all three interval columns.
    """
    keep = [c for c in df.columns if c != array_col]
    # Row ids are pinned by a reliable checkpoint, so the exploded values and
    # the rows they are joined back to always agree, even if a stage reruns.
    checkpoint_root(df.sparkSession)
    rows = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    values = rows.select("_row", F.col(seed_col).alias("_seedkey"), F.size(array_col).alias("_k"),
                         F.posexplode(array_col).alias("_pos", "_value"))
    means = bootstrap_replicate_means(values, ["_row"], value_col="_value", size_col="_k", unit_col="_pos",
                                      seed_col="_seedkey", replicates=replicates, max_draws=max_draws,
                                      seed=seed, block_rows=block_rows)
    interval = percentile_interval(means, ["_row"], alpha)
    return rows.join(interval, "_row", "left").select(*keep, "bootstrap_mean", "left_border", "right_border")
