"""Small hand-made logs written as Parquet tables in a fresh folder; every row is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from pageworth.sources import schemas

# 2016-11-20 03:00:00 in Moscow (UTC+3); event times below are seconds after it.
BASE = 1479600000
MOSCOW = dt.timezone(dt.timedelta(hours=3))


def moscow_text(t: int) -> str:
    return dt.datetime.fromtimestamp(BASE + t, MOSCOW).strftime("%Y-%m-%d %H:%M:%S")


DAY = dt.date(2016, 11, 20)


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> str:
    os.makedirs(root, exist_ok=True)
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.LOG_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def hand_case() -> dict[str, list[tuple]]:
    """A visit set with boundary cases: lead edge, reloads, same-second click, exclusive end."""
    visits = [(1, DAY, BASE + 100, 100, "u1"), (2, DAY, BASE + 100, 100, "u2"),
              (3, DAY, BASE + 1000, 100, "u1"), (4, DAY, BASE + 100, 100, "u3")]
    access = [(t, req, user, status) for user, t, req, status in [
        ("u1", 39, "/brands/5", "200"),          # one second before the lead
        ("u1", 40, "/product/1", "200"),         # exactly on the lead
        ("u1", 110, "/product--x/1?a=b", "200"),  # reload
        ("u1", 115, "/search", "200"),           # unclassified
        ("u1", 118, "/product/1", "200"),        # still a reload
        ("u1", 130, "/catalog/7/list", "200"),   # same second as a click
        ("u1", 150, "/product/1", "200"),        # real return
        ("u1", 160, "/offer/abc", "404"),        # bad status
        ("u1", 1010, "/product/1", "200"),       # reload across visits
        ("u2", 120, "/product/1", "200"),        # no later revenue
        ("u2", 200, "/catalog/7", "200"),        # on the exclusive end
        (None, 120, "/product/1", "200"),        # no user
    ]]
    access = [(DAY, moscow_text(t), req, user, status) for t, req, user, status in access]
    cpc = [(DAY, moscow_text(t), cookie, price, flt, state) for cookie, t, price, flt, state in [
        ("u1", 90, 100.0, 0, 1),    # clicks get no lead
        ("u1", 130, 10.0, None, 1),  # worth 3
        ("u1", 140, 50.0, 1, 1),    # fraud
        ("u1", 200, 100.0, 0, 1),   # on the exclusive end
        ("u1", 1020, 10.0, 0, 1),   # visit without views
        ("u2", 110, 20.0, 0, 1),    # before the view
    ]]
    cpa = [(DAY, moscow_text(t), cookie, price, fee, flt, state, type_id)
           for cookie, t, price, fee, flt, state, type_id in [
               ("u1", 170, 2000.0, 0.02, 0, 1, None),  # worth 2
               ("u1", 175, 2000.0, 0.02, 0, 1, 1),     # not add-to-cart
               ("u2", 150, 2000.0, 0.02, 0, 0, 0),     # staff
           ]]
    return {"visits": visits, "access_log": access, "cpc_clicks": cpc, "cpa_clicks": cpa}
