"""Funnels over visits and the latest event before a row, against brute force (rows made up).

User 1 is hot and many gaps are short, so visits run over several midnights.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tallyframe.operators.sequences import funnel_sessions, latest_before

START = dt.datetime(2024, 1, 30, 20)
STEPS = ["view", "search", "view", "buy"]


def _events():
    rng = random.Random(9)
    out = []
    for i in range(600):
        minutes = rng.randrange(0, 60 * 24 * 5, 10)
        out.append((i, rng.choice([1, 1, 1, 2, 3]), START + dt.timedelta(minutes=minutes), rng.choice(["view", "search", "buy", "x"])))
    return out


def test_funnel_follows_the_order_of_steps_over_midnight(spark):
    gap, events = dt.timedelta(minutes=30), _events()
    want = []
    for user in (1, 2, 3):
        last = None
        for i, _, at, kind in sorted((e for e in events if e[1] == user), key=lambda e: (e[2], e[0])):
            if last is None or at - last > gap:
                want.append([user, at, 0])
            visit = want[-1]
            if visit[2] < len(STEPS) and kind == STEPS[visit[2]]:
                visit[2] += 1
            last = at
    df = spark.createDataFrame(events, "id long, user long, at timestamp_ntz, kind string")
    got = funnel_sessions(df.repartition(4), "user", "at", "id", "kind", STEPS, F.expr("INTERVAL 30 MINUTE"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want))
    assert any(reached == len(STEPS) for _, _, reached in want)
    assert funnel_sessions(df.limit(0), "user", "at", "id", "kind", STEPS, F.expr("INTERVAL 30 MINUTE")).count() == 0


def test_latest_event_before_a_row_on_any_earlier_day(spark):
    events = [e for e in _events() if e[2].day % 2] + [(900, 1, None, "no time"), (901, None, START, "no user")]
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 2, 3, 4]), START + dt.timedelta(minutes=rng.randrange(-600, 9000, 10))) for i in range(200)]
    rows += [(300, None, START), (301, 1, None), (302, None, None)]
    df = spark.createDataFrame(rows, "row long, user long, at timestamp_ntz")
    seen = spark.createDataFrame(events, "id long, user long, at timestamp_ntz, kind string")
    got = {r.row: (r.event, r.kind) for r in latest_before(
        df.repartition(4), seen, "user", "at", "at", "id", {"id": "event", "kind": "kind"}).collect()}
    for row, user, at in rows:
        before = [(e[2], e[0], e[3]) for e in events if None not in (user, at, e[2]) and e[1] == user and e[2] <= at]
        assert got[row] == (max(before)[1:] if before else (None, None))
    assert len(got) == len(rows)
