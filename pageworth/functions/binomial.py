"""Upper tail of the binomial distribution as an Arrow-batched pandas UDF; Spark has none."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def log_upper_tail(successes: np.ndarray, trials: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """log P(X >= successes), also where the probability itself is too small for a double.

    The terms are summed from ``successes`` away from the mean, so that they fall
    from the first on; below the mean that gives the other tail.
    """
    k, n, p = (np.asarray(v, dtype=float) for v in (successes, trials, chance))
    upper = k > n * p
    first = np.where(upper, k, k - 1)
    choose = [math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1) if b >= 0 else 0.0 for a, b in zip(n, first)]
    start = np.array(choose) + first * np.log(p) + (n - first) * np.log1p(-p)
    total, term, at, odds = np.ones(len(k)), np.ones(len(k)), first.copy(), p / (1 - p)
    left = np.flatnonzero(first >= 0)
    while len(left):
        i = at[left]
        term[left] *= np.where(upper[left], (n[left] - i) / (i + 1) * odds[left], i / (n[left] - i + 1) / odds[left])
        at[left] += np.where(upper[left], 1, -1)
        total[left] += term[left]
        left = left[term[left] > 1e-17 * total[left]]
    tail = start + np.log(total)
    with np.errstate(divide="ignore"):
        return np.where(upper, tail, np.where(first < 0, 0.0, np.log1p(-np.exp(np.minimum(tail, 0.0)))))


@F.pandas_udf(T.DoubleType())
def _log_tail_udf(successes: pd.Series, trials: pd.Series, chance: pd.Series) -> pd.Series:
    return pd.Series(log_upper_tail(successes, trials, chance))


def log_binomial_tail(successes: Column, trials: Column, chance: Column) -> Column:
    """Column of log P(X >= successes) in ``trials`` trials; no argument may be NULL."""
    return _log_tail_udf(successes.cast("double"), trials.cast("double"), chance.cast("double"))
