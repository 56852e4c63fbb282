"""Reload removal, interval joins and running sums against brute force, on both plans."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pageworth.operators import attach as att
from pageworth.operators.attribution import downstream_revenue
from pageworth.operators.reloads import drop_reloads
from pageworth.operators.skew import heavy_users, with_span

SETTINGS = {"plain": (1_000_000, 86_400), "split": (5, 50)}


def _views(seed=3, n=400):
    rng = random.Random(seed)
    users = ["u1"] * 150 + ["u2", "u3", "u 4", "U1"] * 40 + ["u5"] * 90
    out = []
    for _ in range(n):
        u = rng.choice(users)
        t = rng.choice([None] + list(range(1000, 1300, 7)))
        page = rng.choice([(1, "1"), (1, "2"), (2, "1"), (4, "")])
        req = rng.choice(["/a", "/b"])
        out.append((u, t, req, page[0], page[1]))
    return out


def _brute_reloads(rows):
    key = lambda r: (r[1] is not None, r[1] or 0, r[3], r[4], r[2])  # NULL times first
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    kept = []
    for seq in by_user.values():
        seq.sort(key=key)
        prev = None
        for r in seq:
            if prev is None or (prev[3], prev[4]) != (r[3], r[4]):
                kept.append(r)
            prev = r
    return Counter(kept)


def _heavy(spark, df, target, coarse):
    time = next(c for c in ("access_time", "event_time", "visit_start_time") if c in df.columns)
    return heavy_users([with_span(df, time)], target, coarse)


@pytest.mark.parametrize("plan", sorted(SETTINGS))
def test_reload_removal_matches_brute_force(spark, plan):
    target, coarse = SETTINGS[plan]
    rows = _views()
    df = spark.createDataFrame(rows, "user_id string, access_time long, request string, page_type int, page_id string")
    heavy = _heavy(spark, df, target, coarse)
    got = drop_reloads(df, heavy, coarse)
    assert Counter(tuple(r) for r in got.collect()) == _brute_reloads(rows)
    # idempotent, and independent of input order
    again = drop_reloads(got, heavy, coarse)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in got.collect())
    shuffled = drop_reloads(df.repartition(7).orderBy(F.rand(1)), heavy, coarse)
    assert Counter(tuple(r) for r in shuffled.collect()) == _brute_reloads(rows)


def _visits_and_events(seed=5):
    rng = random.Random(seed)
    visits = [(i, rng.choice(["u1", "u1", "u2", "u3"]), rng.randrange(0, 500), rng.choice([0, 1, 30, 200]),
               None) for i in range(60)]
    events = []
    for _ in range(300):
        kind = rng.choice(["access", "cpc click"])
        events.append((rng.choice(["u1", "u1", "u2", "u4"]), kind, rng.choice([None] + list(range(-100, 800))),
                       0.0 if kind == "access" else rng.choice([None, 1.0, 2.5]),
                       None, None, None, 60 if kind == "access" else 0))
    return visits, events


@pytest.mark.parametrize("plan", sorted(SETTINGS))
def test_interval_join_and_running_sum_match_brute_force(spark, plan):
    target, coarse = SETTINGS[plan]
    visits, events = _visits_and_events()
    vdf = spark.createDataFrame(visits, "visit_id long, user_id string, visit_start_time long, "
                                        "visit_duration long, visit_day date")
    edf = spark.createDataFrame(events, "user_id string, event string, event_time long, price double, "
                                        "request string, page_type int, page_id string, lead int")
    heavy = _heavy(spark, edf, target, coarse)
    timeline = att.attach_events(vdf, edf, heavy, 60, coarse)
    pairs = [(v[0], e[1], e[2], e[3]) for v in visits for e in events
             if v[1] == e[0] and e[2] is not None and v[2] - e[7] <= e[2] < v[2] + v[3]]
    got = [(r.visit_id, r.event, r.event_time, r.price) for r in timeline.collect()]
    assert Counter(got) == Counter(pairs)

    scored = downstream_revenue(timeline, heavy, coarse).collect()
    for r in scored:
        later = [p[3] for p in pairs if p[0] == r.visit_id and p[2] >= r.event_time and p[3] is not None]
        expected = sum(later) if later else None
        assert r.pre_cpm == (pytest.approx(expected) if expected is not None else None)

    outside = att.events_outside_visits(vdf, edf, heavy, 60, coarse).collect()
    inside_keys = Counter((e[0], e[2], e[7]) for e in events
                          if any(v[1] == e[0] and e[2] is not None and v[2] - e[7] <= e[2] < v[2] + v[3] for v in visits))
    all_keys = Counter((e[0], e[2], e[7]) for e in events)
    assert Counter((r.user_id, r.event_time, r.lead) for r in outside) == all_keys - inside_keys


def test_downstream_revenue_never_rises(spark, data_dir):
    import os
    from pageworth.config import DEFAULT
    from pageworth.plans.pipeline import PageValuePipeline
    config = DEFAULT.but(heavy_rows=50, coarse_bucket_seconds=600)  # force split chunks on real data
    rows = PageValuePipeline(spark, os.path.join(data_dir, "sf0.01"), config).scored.collect()
    by_visit = {}
    for r in rows:
        by_visit.setdefault(r.visit_id, []).append(r)
    checked = 0
    for visit_rows in by_visit.values():
        if any(r.price is not None and r.price < 0 for r in visit_rows):
            continue
        visit_rows.sort(key=lambda r: r.event_time)
        values = [r.pre_cpm if r.pre_cpm is not None else 0.0 for r in visit_rows]
        assert all(a >= b - 1e-9 for a, b in zip(values, values[1:]))
        checked += 1
    assert checked > 100
