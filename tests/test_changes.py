"""The change merge against a replay in plain Python, on feeds made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from tallyframe.plans.changes import UPSERT_COLUMNS, merge_staff_changes, staff_versions

STAFF = ("staff_id long, first_name string, last_name string, email string, department string, "
         "salary long, manager_id long")
CHANGES = ("change_id long, batch_no int, staff_id long, op string, new_staff_id long, first_name string, "
           "last_name string, department string, salary long, manager_id long, changed_at int")
#: Ids that a double cannot hold.
BIG = 2 ** 53


def replay(staff, changes):
    names = [c.split()[0] for c in STAFF.split(", ")]
    fields = [c.split()[0] for c in CHANGES.split(", ")]
    current = {r[0]: dict(zip(names, r)) for r in staff}
    events = [dict(zip(fields, r)) for r in {r[0]: r for r in changes}.values()]
    for e in sorted(events, key=lambda e: (e["batch_no"], e["changed_at"], e["change_id"])):
        op, key = (e["op"] or "").strip().lower(), e["staff_id"]
        if op == "upsert":
            record = current.get(key) or dict.fromkeys(names)
            current[key] = record | {"staff_id": key} | {c: e[c] for c in UPSERT_COLUMNS}
        elif op == "delete":
            current.pop(key, None)
        elif op == "rekey" and e["new_staff_id"] is not None and key in current:
            current[e["new_staff_id"]] = current.pop(key) | {"staff_id": e["new_staff_id"]}
    return sorted(tuple(r.values()) for r in current.values())


def merged(spark, staff, changes, root):
    rows = merge_staff_changes(spark, spark.createDataFrame(staff, STAFF), spark.createDataFrame(changes, CHANGES), root)
    return sorted(map(tuple, rows.collect()), key=lambda r: r[0])


def change(n, batch, key, op, to=None, at=0):
    return (n, batch, key, op, to, f"f{n}", None if n % 3 else "l", f"d{n}", BIG + n, None, at)


def person(key):
    return (key, f"first{key}", "last", f"mail{key}", "dept", BIG + key, BIG + 1)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_feeds_match_a_replay(spark, seed):
    rng = random.Random(seed)
    keys = [BIG + k for k in range(24)]
    staff = [person(k) for k in keys[:12]]
    ops = ["upsert", "delete", "rekey", "rekey", " ReKey", "Delete ", "merge", None]
    changes = [change(n, rng.randrange(4), rng.choice(keys), rng.choice(ops), rng.choice([*keys, None]), rng.randrange(5))
               for n in range(250)]
    changes += changes[:20]
    assert merged(spark, staff, changes, tempfile.mkdtemp()) == replay(staff, changes)


def test_long_chain_of_moves_and_cycles(spark):
    staff = [person(0), person(1000), person(1001)]
    changes = [change(n, 1, n, "rekey", n + 1, n) for n in range(150)]
    # Two records swap places by way of a third key; one re-key goes nowhere.
    changes += [change(500, 2, 1000, "rekey", 1002), change(501, 2, 1001, "rekey", 1000),
                change(502, 2, 1002, "rekey", 1001), change(503, 2, 1000, "rekey", 1000)]
    assert merged(spark, staff, changes, tempfile.mkdtemp()) == replay(staff, changes)


def test_late_batch_takes_effect_where_it_belongs(spark):
    root = tempfile.mkdtemp()
    staff = [person(1), person(2), person(3)]
    feed = [change(1, 1, 1, "upsert"), change(2, 3, 2, "rekey", 9)]
    assert merged(spark, staff, feed, root) == replay(staff, feed)
    feed += [change(3, 0, 2, "delete"), change(4, 0, 1, "delete")]
    assert merged(spark, staff, feed, root) == replay(staff, feed)
    feed += [change(5, 4, 3, "rekey", 1)]
    assert merged(spark, staff, feed, root) == replay(staff, feed)
    assert merged(spark, staff, feed, root) == replay(staff, feed)


def test_no_changes_leave_the_table(spark):
    assert merged(spark, [person(1)], [], tempfile.mkdtemp()) == [person(1)]


def replay_versions(staff, changes):
    """The versions by a plain replay; rows are (key, *values, valid_from, valid_to)."""
    names = [c.split()[0] for c in STAFF.split(", ")]
    fields = [c.split()[0] for c in CHANGES.split(", ")]
    current = {r[0]: ([dict(zip(names, r))[c] for c in UPSERT_COLUMNS], None) for r in staff}
    versions = []

    def end(key, at):
        values, since = current.pop(key, (None, at))
        if since != at:
            versions.append((key, *values, since, at))
        return values

    events = [dict(zip(fields, r)) for r in {r[0]: r for r in changes}.values()]
    for e in sorted(events, key=lambda e: (e["changed_at"], e["change_id"])):
        op, key, to, at = (e["op"] or "").strip().lower(), e["staff_id"], e["new_staff_id"], e["changed_at"]
        if op in ("upsert", "delete"):
            end(key, at)
            if op == "upsert":
                current[key] = ([e[c] for c in UPSERT_COLUMNS], at)
        elif op == "rekey" and to not in (None, key) and key in current:
            values = current[key][0]
            end(key, at)
            end(to, at)
            current[to] = (values, at)
    return sorted([*versions, *((k, *v, since, None) for k, (v, since) in current.items())], key=str)


def versions_of(spark, staff, changes):
    timed = CHANGES.replace("changed_at int", "changed_at timestamp_ntz")
    out = staff_versions(spark.createDataFrame(staff, STAFF), spark.createDataFrame(changes, timed), tempfile.mkdtemp())
    assert out.columns == ["staff_id", *UPSERT_COLUMNS, "valid_from", "valid_to"]
    return sorted(map(tuple, out.collect()), key=str)


def hours(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_versions_match_a_replay(spark, seed):
    rng = random.Random(seed)
    keys = [BIG + k for k in range(16)]
    staff = [person(k) for k in keys[:8]]
    ops = ["upsert", "upsert", "delete", "rekey", "rekey", " ReKey", "merge", None]
    # A third of the changes are about one key; many happen at the same time.
    changes = [change(n, rng.randrange(4), rng.choice([keys[0]] * 8 + keys), rng.choice(ops), rng.choice([*keys, None]),
                      hours(8 * rng.randrange(30))) for n in range(300)]
    assert versions_of(spark, staff, [*changes, *changes[:20]]) == replay_versions(staff, changes)


def test_versions_over_a_long_chain_of_moves(spark):
    staff = [person(0), person(1000), person(1001)]
    changes = [change(n, 1, n, "rekey", n + 1, hours(n)) for n in range(100)]
    changes += [change(500, 2, 1000, "rekey", 1002, hours(0)), change(501, 2, 1001, "rekey", 1000, hours(0)),
                change(502, 2, 1002, "rekey", 1001, hours(0)), change(503, 2, 7777, "rekey", 1000, hours(1))]
    assert versions_of(spark, staff, changes) == replay_versions(staff, changes)


def test_versions_without_changes(spark):
    assert versions_of(spark, [person(1)], []) == replay_versions([person(1)], [])
    assert versions_of(spark, [], []) == []
