"""Ledger replay, change merge, ingest, CSV load and streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import ROUND_HALF_EVEN, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.operators.ledger import replay_ledger
from tallyframe.plans import changes as change_plans
from tallyframe.sources.csv_loader import PASSENGER_SCHEMA, load_passenger_csv
from tallyframe.streaming.daily_active import daily_active_users_report, run_daily_active_users


def _brute_ledger(rows):
    out = {}
    cent = Decimal("0.01")
    for acc, seq, eid, kind, amount, rate in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        st = out.setdefault(acc, {"b": Decimal(0), "d": 0, "a": 0, "x": 0, "f": Decimal(0), "r": Decimal(0)})
        st["r"] = Decimal(repr(rate))
        k = (kind or "").strip().lower()
        if amount is None or amount < 0:
            continue
        a = Decimal(repr(amount))
        if k == "open":
            st["b"] = a
        elif k == "deposit":
            st["b"] += a
            st["d"] += 1
        elif k == "withdrawal":
            if st["b"] - 1000 > a:
                st["b"] -= a
                st["a"] += 1
            elif st["b"] > a:
                st["b"] -= a * Decimal("1.1")
                st["f"] += a * Decimal("0.1")
                st["a"] += 1
            else:
                st["x"] += 1

    def q(x):
        return x.quantize(cent, rounding=ROUND_HALF_EVEN)
    return {k: (q(v["b"]), v["d"], v["a"], v["x"], q(v["f"]), q(v["b"] * v["r"])) for k, v in out.items()}


def test_ledger_replay_matches_sequential_fold(spark):
    rng = random.Random(1)
    rows = []
    eid = 0
    kinds = ["deposit", "Withdrawal", " withdrawal", "deposit ", "fee", None]
    for acc in range(1, 6):
        n = 300 if acc == 1 else rng.randint(1, 20)  # account 1 is hot
        rows.append((acc, 1, eid, "open", float(rng.randint(0, 3000)), 0.03))
        eid += 1
        for seq in range(2, n + 2):
            amount = rng.choice([round(rng.uniform(0, 2500), 2), 0.005, None, -5.0])
            rows.append((acc, seq, eid, rng.choice(kinds), amount, 0.03))
            eid += 1
    df = spark.createDataFrame(
        rows, "account_id long, entry_seq long, entry_id long, kind string, amount double, interest_rate double")
    got = {r["account_id"]: tuple(r)[1:] for r in replay_ledger(df.repartition(3), 4).collect()}
    assert got == _brute_ledger(rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_staff_merge_matches_brute_force_and_is_idempotent(spark, folder):
    sf001 = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    work = tempfile.mkdtemp(prefix="merge-")
    first = change_plans.apply_staff_changes(spark, sf001, work).toPandas()
    staff = pd.read_parquet(os.path.join(sf001, "staff.parquet"))
    ch = pd.read_parquet(os.path.join(sf001, "staff_changes.parquet")).drop_duplicates("change_id")
    ch["op"] = ch["op"].str.strip().str.lower()
    ch = ch[ch.op.isin(["upsert", "delete", "rekey"]) & ~((ch.op == "rekey") & ch.new_staff_id.isna())]
    cur = {r["staff_id"]: r for r in staff.to_dict("records")}
    for ev in ch.sort_values(["batch_no", "changed_at", "change_id"]).to_dict("records"):
        k = ev["staff_id"]
        if ev["op"] == "upsert":
            base = dict(cur.get(k) or {c: None for c in staff.columns})
            base["staff_id"] = k
            for c in change_plans.UPSERT_COLUMNS:
                base[c] = ev[c]
            cur[k] = base
        elif ev["op"] == "delete":
            cur.pop(k, None)
        else:
            rec = cur.pop(k, None)
            if rec is not None:
                rec = dict(rec)
                rec["staff_id"] = int(ev["new_staff_id"])
                cur[rec["staff_id"]] = rec
    assert sorted(first["staff_id"]) == sorted(cur)
    by_id = first.set_index("staff_id")
    for k, rec in cur.items():
        for c in ["first_name", "department", "email", "title"]:
            a, b = by_id.loc[k, c], rec[c]
            assert (pd.isna(a) and pd.isna(b)) or a == b
    again = change_plans.apply_staff_changes(spark, sf001, work).toPandas()
    assert sorted(map(tuple, again.astype(str).values)) == sorted(map(tuple, first.astype(str).values))


def test_csv_load_round_trip_and_quarantine(spark, sf001):
    work = tempfile.mkdtemp(prefix="csv-")
    src = spark.read.parquet(os.path.join(sf001, "passengers.parquet"))
    csv_dir = os.path.join(work, "export")
    (src.write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(csv_dir))
    # Made-up broken rows for the test: bad class, bad survived, text age, negative fare.
    bad_dir = os.path.join(work, "bad")
    os.makedirs(bad_dir)
    header = ",".join(f.name for f in PASSENGER_SCHEMA.fields)
    with open(os.path.join(bad_dir, "bad.csv"), "w") as fh:
        fh.write(header + "\n")
        fh.write('900001,1,4,"Test, Mr. A",male,30.0,0,0,T1,7.25,,S\n')
        fh.write('900002,2,1,"Test, Mrs. B",female,30.0,0,0,T2,7.25,,S\n')
        fh.write('900003,0,1,"Test, Dr. C",male,old,0,0,T3,7.25,,S\n')
        fh.write('900004,0,1,"Test, Ms. D",female,20.0,0,0,T4,-1.0,,S\n')
        fh.write(',0,1,"Test, E",female,20.0,0,0,T5,1.0,,S\n')
    table = load_passenger_csv(spark, csv_dir, os.path.join(work, "t"), os.path.join(work, "q"))
    assert src.exceptAll(table).count() == 0 and table.exceptAll(src).count() == 0
    load_passenger_csv(spark, bad_dir, os.path.join(work, "t2"), os.path.join(work, "q2"))
    reasons = sorted(r["reason"] for r in spark.read.parquet(os.path.join(work, "q2")).collect())
    assert reasons == ["age does not parse", "missing passenger_id", "negative fare",
                       "pclass not 1 to 3", "survived not 0 or 1"]
    assert spark.read.parquet(os.path.join(work, "t2")).count() == 0


def test_csv_load_follows_the_header_and_reads_whole_records(spark):
    # Made-up manifest for the test: two columns swapped, a name over two lines, broken rows.
    work = tempfile.mkdtemp(prefix="csv-")
    source = os.path.join(work, "in")
    os.makedirs(source)
    names = [f.name for f in PASSENGER_SCHEMA.fields]
    names[6], names[7] = names[7], names[6]
    with open(os.path.join(source, "a.csv"), "w") as fh:
        fh.write(",".join(names) + "\n")
        fh.write('1,1,3,"Test,\nMr. A",male,30.0,5,0,T1,7.25,,S\n')
        fh.write('2,1,3,"Test, B",male,30.0,5,0,T1,7.25,,S,more\n')
        fh.write('3,1,3,"Test, C",male\n')
        fh.write('4,1,3,"Test, D",male,NaN,5,0,T1,7.25,,S\n')
        fh.write('5,1,3,"Test, E",male,30.0,5,0,T1,Infinity,,S\n')
    table = load_passenger_csv(spark, source, os.path.join(work, "t"), os.path.join(work, "q"))
    assert [(r["passenger_id"], r["name"], r["sib_sp"], r["parch"]) for r in table.collect()] == [
        (1, "Test,\nMr. A", 0, 5)]
    failed = {r["raw_line"][0]: r["reason"] for r in spark.read.parquet(os.path.join(work, "q")).collect()}
    assert failed == {"2": "wrong number of fields", "3": "wrong number of fields", "4": "age does not parse",
                      "5": "fare does not parse"}
    with open(os.path.join(source, "a.csv"), "w") as fh:
        fh.write("passenger_id,survived\n1,1\n")
    with pytest.raises(ValueError):
        load_passenger_csv(spark, source, os.path.join(work, "t2"), os.path.join(work, "q2"))


def test_streaming_daily_actives_counts_late_and_repeated_events(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "incoming")
    schema = "event_id long, user_id long, country string, occurred_at timestamp_ntz"
    t0 = dt.datetime(2024, 3, 1, 12)
    deliveries = [
        [(1, 10, "NL", t0), (2, 11, "NL", t0), (3, None, "FR", t0)],
        [(4, 12, "NL", t0 + dt.timedelta(days=3)), (2, 11, "NL", t0)],  # a repeat
        [(5, 13, "NL", t0 + dt.timedelta(days=8)), (6, 14, "NL", t0 + dt.timedelta(days=4))],
        [(7, 15, "NL", t0 + dt.timedelta(days=3)), (8, 10, "NL", t0)],  # five days late
    ]
    ckpt, sink = os.path.join(work, "ckpt"), os.path.join(work, "sink")
    st = spark.createDataFrame([], schema).schema
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"d={i:03d}"))
        run_daily_active_users(spark, os.path.join(src, "*"), st, ckpt, sink, files_per_batch=1)
    got = {(r["event_date"], r["country"]): r["users"] for r in daily_active_users_report(spark, sink).collect()}
    d = t0.date()
    assert got == {(d, "NL"): 2, (d, "FR"): 0, (d + dt.timedelta(days=3), "NL"): 2,
                   (d + dt.timedelta(days=8), "NL"): 1, (d + dt.timedelta(days=4), "NL"): 1}
    run_daily_active_users(spark, os.path.join(src, "*"), st, ckpt, sink, files_per_batch=1)
    again = {(r["event_date"], r["country"]): r["users"] for r in daily_active_users_report(spark, sink).collect()}
    assert again == got


def test_streaming_event_ingest_survives_replays_and_late_rows(spark):
    from tallyframe.streaming.ingest import run_event_ingest

    work = tempfile.mkdtemp(prefix="stream-ingest-")
    src = os.path.join(work, "incoming")
    schema = "event_id long, user_id long, country string, occurred_at timestamp_ntz"
    t0 = dt.datetime(2024, 5, 1, 9)
    deliveries = [
        [(1, 10, "NL", t0), (2, 11, "NL", t0), (2, 11, "NL", t0)],
        [(3, 12, "FR", t0 + dt.timedelta(days=2)), (1, 10, "NL", t0)],    # a redelivery
        [(4, 13, "FR", t0 + dt.timedelta(days=6)), (5, None, "NL", t0)],  # a late, anonymous event
    ]
    st = spark.createDataFrame([], schema).schema
    ckpt, table = os.path.join(work, "ckpt"), os.path.join(work, "events")
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"d={i:03d}"))
        out = run_event_ingest(spark, os.path.join(src, "*"), st, ckpt, table, files_per_batch=1)
    ids = sorted(r["event_id"] for r in out.collect())
    assert ids == [1, 2, 3, 4, 5]
    late = out.where(F.col("event_id") == 5).first()
    assert late["event_date"] == t0.date()
    # A fresh checkpoint replays every delivery: the keyed append adds nothing.
    again = run_event_ingest(spark, os.path.join(src, "*"), st, os.path.join(work, "ckpt2"), table)
    assert sorted(r["event_id"] for r in again.collect()) == ids
