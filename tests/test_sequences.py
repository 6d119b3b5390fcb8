"""Sequence operators against brute force on small, made-up event lists.

Key 7 is deliberately hot (most rows) and spans several day buckets, and the
rows include ties in time (broken by id) to exercise the ordering rules.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators.ranking import global_unique_rank
from tallyframe.operators.sequences import uncovered_days, with_frame_sums, with_positions, with_previous
from tallyframe.plans.web import collapse_event_runs


def _events(spark, n=400, seed=3):
    rng = random.Random(seed)
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i in range(n):
        user = 7 if rng.random() < 0.6 else rng.randint(1, 5)
        ts = base + dt.timedelta(hours=rng.randint(0, 24 * 6))
        rows.append((i, user, ts, rng.randint(-50, 50), rng.choice(["a", "b", "click"])))
    return spark.createDataFrame(rows, "id long, user long, ts timestamp_ntz, v long, kind string"), rows


def _brute_sequences(rows):
    per = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        per.setdefault(r[1], []).append(r)
    return per


def test_positions_prefix_and_neighbours_match_brute_force(spark):
    df, rows = _events(spark)
    order = [F.col("ts").asc(), F.col("id").asc()]
    pos = with_positions(df.repartition(5), ["user"], order, F.to_date("ts"),
                         prefix_of={"run": F.col("v")})
    prev = with_previous(pos, ["user"], order, F.to_date("ts"), {"v": "prev_v"})
    got = {r["id"]: (r["pos"], r["run"], r["prev_v"]) for r in prev.collect()}
    for user, seq in _brute_sequences(rows).items():
        running = 0
        for i, r in enumerate(seq):
            running += r[3]
            want_prev = seq[i - 1][3] if i > 0 else None
            assert got[r[0]] == (i + 1, running, want_prev)


def test_positions_and_previous_rows_without_buckets_are_the_same(spark):
    df, _ = _events(spark)
    order = [F.col("ts").asc(), F.col("id").asc()]
    both = [with_previous(with_positions(df, ["user"], order, bucket, prefix_of={"run": F.col("v")}),
                          ["user"], order, bucket, {"v": "prev_v"}).select("id", "pos", "run", "prev_v")
            for bucket in (F.to_date("ts"), None)]
    assert both[0].dtypes == both[1].dtypes and sorted(both[0].collect()) == sorted(both[1].collect())


def _web_log(spark, folder, rows):
    df = spark.createDataFrame(rows, "event_id long, user_id long, occurred_at timestamp_ntz, event_type string")
    df.write.parquet(f"{folder}/web_log.parquet")


def test_event_runs_go_on_over_midnight_and_keep_odd_rows(spark, tmp_path):
    def at(day, hour):
        return dt.datetime(2024, 12, 30) + dt.timedelta(days=day, hours=hour)

    # Made-up events: user 1 clicks through two midnights and a year's end, user 2
    # has events without a type, user 3 one without a time.
    rows = [(1, 1, at(0, 5), "view"), (2, 1, at(0, 23), "click"), (3, 1, at(1, 4), "click"), (4, 1, at(1, 4), "click"),
            (5, 1, at(3, 1), "click"), (6, 1, at(3, 2), "view"), (7, 1, at(9, 2), "click"),
            (8, 2, at(0, 1), None), (9, 2, at(0, 2), None), (10, 2, at(0, 3), "view"), (11, 2, at(1, 3), None), (12, 2, at(2, 3), None),
            (13, 3, None, "view"), (14, 3, at(0, 1), "view"), (15, 3, at(0, 2), "click"), (16, None, at(0, 2), "click")]
    _web_log(spark, tmp_path, rows + rows[:6])
    assert {tuple(r) for r in collapse_event_runs(spark, str(tmp_path)).collect()} == {
        (1, 1, "view", 1), (1, 2, "click", 4), (1, 3, "view", 1), (1, 4, "click", 1),
        (2, 0, None, 2), (2, 1, "view", 1), (2, 2, None, 2), (3, 0, "view", 1), (3, 1, "click", 1)}


def test_event_runs_read_the_events_no_more_than_twice(spark, tmp_path):
    _web_log(spark, tmp_path, [])
    runs = collapse_event_runs(spark, str(tmp_path))
    assert runs.collect() == []
    assert runs._jdf.queryExecution().sparkPlan().toString().count("FileScan") <= 2


@pytest.mark.parametrize("before,after", [(2, 2), (3, 0), (0, 1), (60, 70)])
def test_frame_sums_match_brute_force_over_bucket_edges(spark, before, after):
    df, rows = _events(spark)
    order = [F.col("ts").asc(), F.col("id").asc()]
    out = with_frame_sums(df.repartition(5), ["user"], order, F.to_date("ts"), "v", before, after, "total", "n")
    got = {r["id"]: (r["total"], r["n"]) for r in out.collect()}
    want = {}
    for seq in _brute_sequences(rows).values():
        for i, r in enumerate(seq):
            frame = [x[3] for x in seq[max(0, i - before):i + after + 1]]
            want[r[0]] = (sum(frame), len(frame))
    assert got == want


def test_global_unique_rank_is_gapless_and_ordered(spark):
    rng = random.Random(5)
    rows = [(i, rng.randint(0, 4)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, total long").repartition(7)
    ranked = global_unique_rank(df, [F.col("total").desc(), F.col("id").asc()])
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [got[r[0]] for r in want] == list(range(1, len(rows) + 1))


def test_uncovered_days_matches_day_enumeration(spark):
    rng = random.Random(11)
    horizon = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    rows = []
    for key in ["p1", "p2", "p3"]:
        for _ in range(rng.randint(1, 30)):
            start = horizon[0] + dt.timedelta(days=rng.randint(-10, 100))
            rows.append((key, start, start + dt.timedelta(days=rng.randint(0, 6))))
    rows.append(("p4", dt.date(2023, 1, 1), dt.date(2023, 1, 5)))  # entirely outside the horizon
    df = spark.createDataFrame(rows, "k string, s date, e date")
    got = {r["k"]: r["idle_days"] for r in
           uncovered_days(df, ["k"], "s", "e", "2024-01-01", "2024-03-31").collect()}
    days = [horizon[0] + dt.timedelta(days=i) for i in range((horizon[1] - horizon[0]).days + 1)]
    for key in {r[0] for r in rows}:
        spans = [(s, e) for k, s, e in rows if k == key]
        idle = sum(1 for d in days if not any(s <= d <= e for s, e in spans))
        assert got[key] == idle


def test_window_free_positions_survive_repartitioning(spark):
    df, _ = _events(spark, 200, 9)
    order = [F.col("ts").asc(), F.col("id").asc()]
    a = with_positions(df.repartition(1), ["user"], order, F.to_date("ts")).select("id", "pos")
    b = with_positions(df.repartition(9, "id"), ["user"], order, F.to_date("ts")).select("id", "pos")
    assert sorted(a.collect()) == sorted(b.collect())
    w = Window.partitionBy("user").orderBy(*order)
    c = df.select("id", F.row_number().over(w).alias("pos"))
    assert sorted(a.collect()) == sorted(c.collect())


def test_best_pair_below_matches_all_pairs(spark):
    from tallyframe.operators.matching import best_pair_below

    rng = random.Random(21)
    rows = [(g, i, rng.randint(-5, 15)) for g in range(40) for i in range(rng.randint(1, 7))]
    rows += [(99, 0, 5), (99, 1, 5), (98, 0, 5)]  # a repeated value, and a lone row
    df = spark.createDataFrame(rows, "g long, i long, v long")
    got = {r["g"]: r["best_sum"] for r in best_pair_below(df.repartition(3), ["g"], "v", 10).collect()}
    for g in {r[0] for r in rows}:
        vs = [r[2] for r in rows if r[0] == g]
        sums = [vs[a] + vs[b] for a in range(len(vs)) for b in range(a + 1, len(vs)) if vs[a] + vs[b] < 10]
        assert got[g] == (max(sums) if sums else -1)
