"""Precision screen: is a page's mean known well enough to act on?

The test asks whether a shift of ``threshold`` percent of the mean would be
told apart from the mean with this many visits:
``t = (mean * threshold / 100) / (sd / sqrt(n))`` and the two-sided Student-t
p-value on ``n - 1`` degrees of freedom.  A zero deviation gives p = 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pageworth.functions.student_t import t_pvalue


def precision_pvalues(stats: DataFrame, mean_col: str = "cpm_avg", threshold: float = 10.0) -> DataFrame:
    """Add ``pvalue``; NULL when sd is NULL or n < 2 (unless sd = 0, which gives 0)."""
    n, sd, mean = F.col("n"), F.col("sd"), F.col(mean_col)
    t = (mean * F.lit(threshold / 100.0)) / (sd / F.sqrt(n.cast("double")))
    ok = sd.isNotNull() & (sd > 0) & (n >= 2)
    p = t_pvalue(F.when(ok, t), F.when(ok, n - 1))
    return stats.withColumn("pvalue", F.when(sd == 0, F.lit(0.0)).when(ok, p).otherwise(F.lit(None).cast("double")))


def reliable_pages(with_pvalues: DataFrame, level: float = 0.05) -> DataFrame:
    """Rows whose p-value is below ``level`` (strict); NULL p-values are dropped."""
    return with_pvalues.where(F.col("pvalue") < F.lit(float(level)))
