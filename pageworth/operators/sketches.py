"""Cheap per-page summaries for all pages, built on mergeable sketches.

Both aggregates combine partial sketches map-side, so a hot page costs no
more shuffle than a cold one and no group is ever materialised in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ["page_type", "page_id"]


def approx_value_quantiles(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per page: exact visit count and approximate 50th, 90th and 99th percentile of the visit values.

    ``percentile_approx`` returns actual values whose rank is within
    ``n / accuracy`` of the exact rank; for groups smaller than ``accuracy``
    the sketch keeps every value and the result is the exact nearest-rank
    percentile.
    """
    q = F.percentile_approx("cpm_visit", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy(*PAGE_KEY)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select(*PAGE_KEY, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_page_visitors(views: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per page: exact view count and an HLL estimate of distinct visitors.

    The HLL sketch keeps an exact list of hashed visitors while the count is
    small, so small pages are counted exactly; at ``lg_config_k = 14`` the
    relative standard error on large pages is about 0.8 percent.
    """
    return (views.groupBy(*PAGE_KEY)
            .agg(F.count(F.lit(1)).alias("views"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("visitors"))
            .select(*PAGE_KEY, "views", F.col("visitors").cast("bigint")))
