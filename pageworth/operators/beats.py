"""Visitors whose requests keep a regular beat, as programs do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageworth.functions.binomial import log_binomial_tail
from pageworth.session import stored

#: A gap is compared with gaps up to this many seconds shorter or longer.
REACH = 5


def request_gaps(requests: DataFrame) -> DataFrame:
    """How often each visitor has each gap, in seconds, between requests of different times: user_id, gap, same.

    Stored, so that no task needs the memory for sorting times and for comparing gaps at once.
    """
    times = requests.where(F.col("time").isNotNull()).select("user_id", "time").distinct()
    gap = F.col("time") - F.lag("time").over(Window.partitionBy("user_id").orderBy("time"))
    return stored(times.select("user_id", gap.alias("gap")).where(F.col("gap").isNotNull())
                  .groupBy("user_id", "gap").agg(F.count("*").alias("same")), "request-gaps")


def regular_visitors(requests: DataFrame, level: float = 0.05) -> DataFrame:
    """Test each visitor's gaps between requests (user_id, time) for one length that is too frequent by chance.

    People's pauses vary smoothly, so gaps of nearly equal length should be
    about equally frequent.  Returns user_id, requests (distinct times), period
    (the gap with the lowest p-value), pvalue and machine: whether that holds
    for the number of tests of all visitors.
    """
    gaps = request_gaps(requests)
    by_length = Window.partitionBy("user_id").orderBy("gap")
    reach = F.least(F.lit(REACH), F.col("gap") - 1)
    near = F.coalesce(*[F.when(reach == w, F.sum("same").over(by_length.rangeBetween(-w, w))) for w in range(1, REACH + 1)])
    tests = (gaps.select("user_id", "gap", "same", near.alias("near"), (1 / (2 * reach + 1)).alias("chance"),
                         (F.sum("same").over(Window.partitionBy("user_id")) + 1).alias("requests")).where("gap >= 2")
             .withColumn("log_p", log_binomial_tail(F.col("same"), F.col("near"), F.col("chance"))))
    # p-values that differ by rounding only are equal
    best = F.min(F.struct(F.round("log_p", 9), "gap", "log_p"))
    visitors = stored(tests.groupBy("user_id", "requests").agg(best.alias("best"), F.count("*").alias("tests")), "gap-tests")
    total = visitors.agg(F.sum("tests")).first()[0] or 0
    pvalue = F.exp("best.log_p")
    return visitors.select("user_id", "requests", F.col("best.gap").alias("period"), pvalue.alias("pvalue"),
                           (pvalue * total < level).alias("machine"))
