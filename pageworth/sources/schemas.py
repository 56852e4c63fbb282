"""Spark schemas of the shop logs and side files."""

from pyspark.sql import types as T

ACCESS_LOG = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("eventtime", T.StringType()),
    T.StructField("request", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("status", T.StringType()),
])

CPA_CLICKS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("eventtime", T.StringType()),
    T.StructField("cookie", T.StringType()),
    T.StructField("offer_price", T.DoubleType()),
    T.StructField("fee", T.DoubleType()),
    T.StructField("filter", T.IntegerType()),
    T.StructField("state", T.IntegerType()),
    T.StructField("type_id", T.IntegerType()),
])

CPC_CLICKS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("eventtime", T.StringType()),
    T.StructField("cookie", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("filter", T.IntegerType()),
    T.StructField("state", T.IntegerType()),
])

VISITS = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("day", T.DateType()),
    T.StructField("utc_start_time", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("user_id", T.StringType()),
])

# A classified page view: the output of page classification and reload removal.
PAGE_VIEW = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("access_time", T.LongType()),
    T.StructField("request", T.StringType()),
    T.StructField("page_type", T.IntegerType()),
    T.StructField("page_id", T.StringType()),
])

TEXT_LINES = T.StructType([T.StructField("line", T.StringType())])

PAGE_STATS = T.StructType([
    T.StructField("page_type", T.IntegerType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("cpm_avg", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_gtz", T.LongType()),
    T.StructField("sd", T.DoubleType()),
])

VISIT_SOURCES = T.StructType([
    T.StructField("visit_id", T.LongType()),
    T.StructField("source", T.StringType()),
])

LOG_SCHEMAS = {
    "access_log": ACCESS_LOG,
    "cpa_clicks": CPA_CLICKS,
    "cpc_clicks": CPC_CLICKS,
    "visits": VISITS,
    "stat_lines": TEXT_LINES,
    "list_lines": TEXT_LINES,
    "page_stats": PAGE_STATS,
    "visit_sources": VISIT_SOURCES,
}
