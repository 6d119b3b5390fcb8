"""The maintained sales table under any cut into deliveries, and sessions over day edges (rows made up)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.operators.sequences import gap_sessions, with_previous
from tallyframe.sources import daily_sales
from tallyframe.sources.daily_sales import add_sales, read_sales, sales_totals

LINES = ("invoice_id long, line_no int, shopper_id long, created_at timestamp_ntz, stock_code string, "
         "quantity long, unit_price double, sales_month string")


def _lines():
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 30, 12)
    return [(i // 3, i % 3, rng.choice([7, 7, 8, None]), start + dt.timedelta(hours=rng.randrange(72)), rng.choice(["A", "a", "B"]),
             rng.randrange(-3, 9), rng.choice([None, -1.0, 0.0, 1.005, 2.35]), "x") for i in range(200)]


def _rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def expected(spark):
    lines = spark.createDataFrame(_lines(), LINES).where("unit_price >= 0").withColumn("sales_date", F.to_date("created_at"))
    return _rows(sales_totals(lines))


@pytest.mark.parametrize("cuts", [[200], [70, 71, 200]])
def test_deliveries_in_any_cut_give_the_same_table(spark, tmp_path, expected, cuts):
    rows, at = _lines(), 0
    random.Random(len(cuts)).shuffle(rows)
    for cut in cuts:
        # Each delivery repeats some lines of the one before.
        delivery = spark.createDataFrame(rows[max(0, at - 20):cut] + rows[at:at + 5], LINES)
        add_sales(spark, delivery, str(tmp_path))
        at = cut
    revisions = spark.read.parquet(f"{tmp_path}/revisions").count()
    add_sales(spark, delivery, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/revisions").count() == revisions
    assert _rows(read_sales(spark, str(tmp_path))) == expected


def test_a_stop_half_way_is_made_good(spark, tmp_path, expected, monkeypatch):
    rows, root = _lines(), str(tmp_path)
    add_sales(spark, spark.createDataFrame(rows[:150], LINES), root)
    before = _rows(read_sales(spark, root))

    def stop(lines):
        raise RuntimeError("stopped")

    monkeypatch.setattr(daily_sales, "sales_totals", stop)
    with pytest.raises(RuntimeError):
        add_sales(spark, spark.createDataFrame(rows[150:], LINES), root)
    monkeypatch.undo()
    assert _rows(read_sales(spark, root)) == before
    add_sales(spark, spark.createDataFrame(rows[150:], LINES), root)
    assert _rows(read_sales(spark, root)) == expected


def test_no_deliveries(spark, tmp_path):
    add_sales(spark, spark.createDataFrame([], LINES), str(tmp_path))
    assert read_sales(spark, str(tmp_path)).count() == 0


def test_sessions_and_previous_rows_equal_brute_force(spark):
    rng = random.Random(8)
    start, gap = dt.datetime(2024, 3, 1, 22), dt.timedelta(minutes=30)
    rows, at = [(9, start, 1), (9, start + gap, 2), (9, start + 2 * gap + dt.timedelta(microseconds=1), 3)], start
    for i in range(600):  # user 7 is hot, and one of its sessions runs over more than a day
        at += dt.timedelta(minutes=rng.choice([0, 5, 30, 30, 29, 31 if i % 40 == 0 else 20]))
        rows.append((7 if rng.random() < 0.9 else rng.randrange(3), at, 10 + i))
    events = spark.createDataFrame(rows, "user long, at timestamp_ntz, id long").repartition(5)
    want, previous, last = [], {}, {}
    for user, at, i in sorted(rows):
        if user in last and at - last[user][0] <= gap:
            session = want[last[user][2]]
            session[2], session[3] = at, session[3] + 1
        else:
            want.append([user, at, at, 1])
            last[user] = (None, None, len(want) - 1)
        previous[i] = last[user][1]
        last[user] = (at, i, last[user][2])
    got = gap_sessions(events, "user", "at", F.expr("INTERVAL 30 MINUTES"), {"n": F.lit(1)})
    assert _rows(got) == sorted(map(tuple, want))
    assert any(s[1].date() < s[2].date() for s in want)
    first_rows = {i for i, p in previous.items() if p is None}
    paired = with_previous(events, ["user"], [F.col("at"), F.col("id")], F.to_date("at"), {"id": "before"}).collect()
    assert all(r["before"] == previous[r["id"]] for r in paired if r["id"] not in first_rows) and len(paired) == len(rows)
    assert gap_sessions(events.limit(0), "user", "at", F.expr("INTERVAL 30 MINUTES"), {"n": F.lit(1)}).count() == 0
