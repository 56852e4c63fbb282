"""Two-sided Student-t tail probability as an Arrow-batched pandas UDF.

Spark has no t distribution.  The density is integrated from ``|t|`` on with
NumPy over whole Arrow batches, for any number of degrees of freedom.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers receive this module's functions by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Lanczos approximation (g = 7, n = 9) coefficients for log-gamma.
#: Nodes of the tail integral: y = exp(pi / 2 * sinh(k)) turns (0, inf) into the whole line, where equal steps suffice.
_STEP = 1 / 32
_K = np.arange(-4.2, 4.2, _STEP)
_NODES = np.exp(np.pi / 2 * np.sinh(_K))
_WEIGHTS = _STEP * np.pi / 2 * np.cosh(_K) * _NODES


def log_density_factor(df: np.ndarray) -> np.ndarray:
    """log of Gamma((v + 1) / 2) / (Gamma(v / 2) * sqrt(v * pi)), without cancellation for large v."""
    exact = [math.lgamma((v + 1) / 2) - math.lgamma(v / 2) - math.log(v / 2) / 2 if v < 200 else 0.0 for v in df]
    series = -1 / (4 * df) + 1 / (24 * df**3) - 1 / (20 * df**5)
    return np.where(df < 200, exact, series) - math.log(2 * math.pi) / 2


def two_sided_t_pvalue(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """``2 * P(T <= -|t|)`` for Student's t with ``df`` degrees of freedom; NaN where undefined.

    The density right of ``|t|``, relative to its value there, is integrated
    numerically, so small p-values keep their relative precision.
    """
    t, df = np.abs(np.asarray(t, dtype=float)), np.asarray(df, dtype=float)
    out = np.full(t.shape, np.nan)
    out[np.isinf(t) & np.isfinite(df) & (df > 0)] = 0.0
    ok = np.isfinite(t) & np.isfinite(df) & (df > 0)
    for rows in np.array_split(np.flatnonzero(ok), ok.sum() // 10_000 + 1):
        x, v = t[rows, None], df[rows, None]
        scale = 1 / (1 + x * (v + 1) / (v + x * x))  # about the length in which the density falls
        y = scale * _NODES
        fall = np.exp(-(v + 1) / 2 * np.log1p((2 * x * y + y * y) / (v + x * x)))
        at_t = np.exp(log_density_factor(df[rows]) - (df[rows] + 1) / 2 * np.log1p(t[rows] ** 2 / df[rows]))
        out[rows] = np.clip(2 * at_t * scale[:, 0] * (fall @ _WEIGHTS), 0.0, 1.0)
    return out


@F.pandas_udf(T.DoubleType())
def _t_pvalue_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    p = two_sided_t_pvalue(t.to_numpy(dtype=float, na_value=np.nan),
                           df.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(p).where(~np.isnan(p), None)


def t_pvalue(t: Column, df: Column) -> Column:
    """Column of two-sided Student-t p-values; NULL where t or df is NULL or df < 1."""
    return _t_pvalue_udf(t.cast("double"), df.cast("double"))
