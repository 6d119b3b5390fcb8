"""Property tests: operators against brute force on generated small inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyframe.operators.matching import best_pair_below
from tallyframe.operators.sequences import longest_runs, uncovered_days

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(0, 40)), min_size=1, max_size=60))
def test_longest_runs(spark, rows):
    distinct = sorted(set(rows))
    df = spark.createDataFrame(distinct, "k int, v int")
    got = {r["k"]: r["run"] for r in longest_runs(df, ["k"], "v", "run").collect()}
    for k in {r[0] for r in distinct}:
        vs = sorted(v for kk, v in distinct if kk == k)
        best = cur = 1
        for a, b in zip(vs, vs[1:]):
            cur = cur + 1 if b == a + 1 else 1
            best = max(best, cur)
        assert got[k] == best


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(-5, 40), st.integers(0, 6)), min_size=1, max_size=30))
def test_uncovered_days(spark, spans):
    base = dt.date(2024, 1, 1)
    rows = [(k, base + dt.timedelta(days=s), base + dt.timedelta(days=s + n)) for k, s, n in spans]
    df = spark.createDataFrame(rows, "k int, s date, e date")
    got = {r["k"]: r["idle_days"] for r in uncovered_days(df, ["k"], "s", "e", "2024-01-01", "2024-01-31").collect()}
    days = [base + dt.timedelta(days=i) for i in range(31)]
    for k in {r[0] for r in rows}:
        mine = [(s, e) for kk, s, e in rows if kk == k]
        assert got[k] == sum(1 for d in days if not any(s <= d <= e for s, e in mine))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(-10, 20)), min_size=1, max_size=25),
       st.integers(-5, 25))
def test_best_pair_below(spark, rows, limit):
    df = spark.createDataFrame([(g, i, v) for i, (g, v) in enumerate(rows)], "g int, i int, v long")
    got = {r["g"]: r["best_sum"] for r in best_pair_below(df, ["g"], "v", limit).collect()}
    for g in {r[0] for r in rows}:
        vs = [v for gg, v in rows if gg == g]
        sums = [vs[a] + vs[b] for a in range(len(vs)) for b in range(a + 1, len(vs)) if vs[a] + vs[b] < limit]
        assert got[g] == (max(sums) if sums else -1)


def _greedy(requests, items):
    """Brute force: serve requests largest first with the smallest item that fits."""
    pool = sorted(items)
    served = 0
    for r in sorted(requests, reverse=True):
        fit = [i for i, v in enumerate(pool) if v >= r]
        if fit:
            pool.pop(fit[0])
            served += 1
    return served


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.booleans(), st.integers(1, 12)), min_size=1, max_size=40))
def test_satisfiable_requests(spark, rows):
    from tallyframe.operators.matching import satisfiable_requests

    req = [(g, v) for g, is_req, v in rows if is_req]
    sup = [(g, v) for g, is_req, v in rows if not is_req]
    schema = "g int, v int"
    got = {r["g"]: r["satisfied"] for r in satisfiable_requests(
        spark.createDataFrame(req, schema), spark.createDataFrame(sup, schema), ["g"], "v").collect()}
    for g in {r[0] for r in req}:
        assert got[g] == _greedy([v for gg, v in req if gg == g], [v for gg, v in sup if gg == g])


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-20, 20)), min_size=0, max_size=60))
def test_exact_quantiles(spark, values):
    import numpy as np

    from tallyframe.operators.profiling import exact_quantiles

    df = spark.createDataFrame([(v,) for v in values], "v long").repartition(4)
    got = exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.95, 1.0]).first()
    present = [v for v in values if v is not None]
    for i, q in enumerate([0.0, 0.25, 0.5, 0.95, 1.0]):
        want = float(np.quantile(present, q)) if present else None
        assert (got[i] is None and want is None) or abs(got[i] - want) < 1e-9


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-9, 9)), min_size=1, max_size=50))
def test_exact_group_quantiles(spark, rows):
    import numpy as np

    from tallyframe.operators.profiling import exact_group_quantiles

    df = spark.createDataFrame(rows, "g string, v long").repartition(3)
    got = {r["g"]: (r["q0"], r["q1"]) for r in exact_group_quantiles(df, "v", ["g"], [0.5, 0.95]).collect()}
    for g in {r[0] for r in rows}:
        vs = [v for gg, v in rows if gg == g]
        want = (float(np.quantile(vs, 0.5)), float(np.quantile(vs, 0.95)))
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[g], want))
