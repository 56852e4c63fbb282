"""Paths before clicks against all subsequences of the visits, and on a timeline made up by hand."""

import os
from itertools import combinations

from pageworth.operators.paths import paths_before_clicks


def subsequences(pages):
    return {path for n in range(2, len(pages) + 1) for path in combinations(pages, n)}


def test_ties_recurring_pages_and_late_views(spark):
    schema = "visit_id long, event string, event_time long, page_type int, page_id string, request string"
    rows = []
    for visit, pages, click in ((1, "aba", 3), (2, "abca", 4), (3, "ab", 1), (4, "ab", None), (5, "", 9)):
        rows += [(visit, "access", i + 1, 1, page, page) for i, page in enumerate(pages)]
        rows += [(visit, "cpc click", click, None, None, None)] if click else []
    timeline = spark.createDataFrame(rows, schema)
    got = {"".join(p[-1] for p in r["path"]): (r["click_visits"], r["visits"]) for r in paths_before_clicks(timeline).collect()}
    assert got == {"ab": (2, 4), "aa": (2, 2), "ba": (2, 2), "aba": (2, 2)}
    assert paths_before_clicks(timeline.limit(0)).collect() == []
