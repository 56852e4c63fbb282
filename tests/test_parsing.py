"""Text parsing, URL paths, page rules and time conversion."""

import pytest
from pyspark.sql import functions as F

from pageworth.functions.pages import classify
from pageworth.functions.times import local_time_to_epoch
from pageworth.functions.urls import request_path
from pageworth.sources.text import list_length, parse_list_lines, parse_sample_lines


def test_sample_lines(spark):
    lines = ["1\t42\t1.5\t3\t0.5\t[1.0,2.5, 3]",
             "2\t7x\t0.0\t0\t\\N\t[]",
             "3\t9\tnope\t2\t1.0\t[ 4.0 ,  5.0 ]",
             "1\t42\t1.5\t3\t0.5\t[1.0,2.5, 3]"]  # repeated line
    df = parse_sample_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    rows = df.collect()
    assert [tuple(r) for r in rows] == [
        (1, "42", 1.5, 3, 0.5, [1.0, 2.5, 3.0]),
        (2, "7x", 0.0, 0, None, []),
        (3, "9", None, 2, 1.0, [4.0, 5.0]),
        (1, "42", 1.5, 3, 0.5, [1.0, 2.5, 3.0])]


def test_list_lines(spark):
    lines = ["5\t[1, 2,3]", "5\t[]", "007\t[ 9.5 ]"]
    df = parse_list_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = [(r.key, r.n) for r in df.select("key", list_length(F.col("list")).alias("n")).collect()]
    assert got == [("5", 3), ("5", 0), ("007", 1)]


@pytest.mark.parametrize("request_text, path", [
    ("/a/b?x=1#f", "/a/b"), ("/a#f?x", "/a"), ("//host/x", "//host/x"), ("-", ""),
    ("http://x/y", ""), ("/%D0%BA a?q", "/%D0%BA a"), (None, None)])
def test_request_path(spark, request_text, path):
    df = spark.createDataFrame([(request_text,)], "r string")
    assert df.select(request_path(F.col("r"))).first()[0] == path


@pytest.mark.parametrize("path, page", [
    ("/product/12/reviews/3", (1, "3")), ("/product/12/reviews", (1, "12")), ("/products/9x", (1, "9")),
    ("/product--tv/100", (1, "100")), ("/Product/1", (None, None)), ("/catalog/5/list/x", (2, "5")),
    ("/catalog/5", (3, "5")), ("/catalog/x5", (None, None)), ("/offer/", (4, "")),
    ("/offer/a/b", (4, "a/b")), ("/collections/c", (5, "c")), ("/brands/b", (6, "b")),
    ("/articles/a", (7, "a")), ("/search", (None, None)), ("", (None, None))])
def test_page_rules(spark, path, page):
    df = spark.createDataFrame([(path,)], "p string")
    t, i = classify(F.col("p"))
    assert tuple(df.select(t, i).first()) == page


def test_times_ignore_session_zone(spark):
    df = spark.createDataFrame([("2016-11-20 03:00:00",), ("2016-11-20 3:00:00",), ("bad",), (None,)], "e string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for tz in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append([r[0] for r in df.select(local_time_to_epoch(F.col("e"))).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == [1479600000, None, None, None]
    assert results[0] == results[1] == results[2]
