"""Run the DuckDB statement of a query over the same tables and compare with Spark."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("access_log", "cpa_clicks", "cpc_clicks", "visits", "stat_lines", "list_lines", "page_stats", "visit_sources")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _is_num(v) -> bool:
    return isinstance(v, float)


def _key(row) -> tuple:
    """Non-float fields of a row (floats and float lists are compared with a tolerance)."""
    out = []
    for v in row:
        if _is_num(v):
            continue
        if isinstance(v, (list, tuple)):
            out.append(len(v))
        elif hasattr(v, "isoformat"):
            out.append(v.isoformat())
        else:
            out.append(v)
    return tuple(out)


def _floats(row) -> list:
    out = []
    for v in row:
        if _is_num(v):
            out.append(v)
        elif isinstance(v, (list, tuple)):
            out.extend(x for x in v if isinstance(x, float) or x is None)
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)


def diff(spark_rows, duck_rows_, rel: float = 1e-9, abs_: float = 1e-9) -> tuple[list, list]:
    """Rows only on one side, matching rows by non-float fields and floats within a tolerance."""
    groups: dict[tuple, list] = {}
    for r in duck_rows_:
        groups.setdefault(_key(r), []).append(r)
    extra = []
    for r in spark_rows:
        cands = groups.get(_key(r), [])
        fr = _floats(r)
        hit = None
        for i, c in enumerate(cands):
            fc = _floats(c)
            if len(fc) == len(fr) and all(_close(x, y, rel, abs_) for x, y in zip(fr, fc)):
                hit = i
                break
        if hit is None:
            extra.append(r)
        else:
            cands.pop(hit)
    missing = [r for rows in groups.values() for r in rows]
    return extra, missing
