"""Queries without a SQL statement of their result: laws, bounds and brute force."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from tallyframe.operators.profiling import histogram
from tallyframe.operators.sampling import sample_per_stratum
from tallyframe.plans import charts, inference, web


def test_stratified_sample_laws(spark, sf001):
    p = spark.read.parquet(os.path.join(sf001, "passengers.parquet"))
    a = charts.stratified_sample(spark, sf001, n=25, seed=1)
    sizes = {r["pclass"]: r["count"] for r in p.groupBy("pclass").count().collect()}
    got = {r["pclass"]: r["count"] for r in a.groupBy("pclass").count().collect()}
    assert got == {k: min(25, v) for k, v in sizes.items()}
    assert a.exceptAll(p).count() == 0
    b = sample_per_stratum(p.repartition(7), ["pclass"], "passenger_id", 25, 1)
    assert sorted(a.collect()) == sorted(b.collect())
    other = charts.stratified_sample(spark, sf001, n=25, seed=2)
    assert sorted(a.collect()) != sorted(other.collect())


def test_scatter_series_bounds(spark, sf001):
    s = charts.scatter_series(spark, sf001, max_points=30)
    assert s.groupBy("pclass").count().where(F.col("count") > 30).count() == 0
    assert s.where(F.col("age").isNull() | F.col("fare").isNull()).count() == 0


def test_histogram_edges_and_constant_group(spark):
    rows = [(1, float(v)) for v in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10]] + [(2, 5.0), (2, 5.0), (3, None)]
    h = histogram(spark.createDataFrame(rows, "g int, v double"), "v", ["g"], 5)
    got = {(r["g"], r["bin"]): (r["lo"], r["hi"], r["count"]) for r in h.collect()}
    assert [got[(1, b)][2] for b in range(1, 6)] == [2, 2, 2, 2, 3]
    assert got[(2, 1)][0] == 4.5 and got[(2, 5)][1] == 5.5
    assert [got[(2, b)][2] for b in range(1, 6)] == [0, 0, 2, 0, 0]
    assert not any(k[0] == 3 for k in got)


def test_approximate_reports_stay_within_bounds(spark, sf001):
    con = duckdb.connect()
    path = os.path.join(sf001, "web_log.parquet")
    exact = {(a, b): c for a, b, c in con.execute(
        f"SELECT strftime(occurred_at, '%Y-%m'), country, count(DISTINCT user_id) FROM '{path}' GROUP BY 1, 2").fetchall()}
    approx = {(r[0], r[1]): r[2] for r in web.approx_monthly_active_users(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(0.05 * v, 5 if v <= 100 else 0)
    vals = con.execute(f"SELECT event_type, list(dwell_ms ORDER BY dwell_ms) FROM (SELECT DISTINCT * FROM '{path}') "
                       "WHERE dwell_ms IS NOT NULL GROUP BY 1").fetchall()
    got = {r["event_type"]: r for r in web.approx_dwell_percentiles(spark, sf001).collect()}
    for t, xs in vals:
        n = len(xs)
        assert got[t]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo = xs[max(0, int((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, int((q + 0.01) * n) + 1)]
            assert lo <= got[t][col] <= hi


def test_shapiro_and_paired_queries_run(spark, sf001):
    sw = inference.shapiro_wilk(spark, sf001).collect()
    assert all(0 < r["statistic"] <= 1 and 0 <= r["p_value"] <= 1 for r in sw)
    assert {r["n"] for r in sw} == {25}
    tp = inference.t_test_paired(spark, sf001).first()
    pairs = inference.salary_before_after(spark, sf001).where(
        F.col("before").isNotNull() & F.col("after").isNotNull()).count()
    assert tp["n"] == pairs and tp["df"] == pairs - 1


def test_overall_sample_laws(spark, sf001):
    a = charts.sample_passengers(spark, sf001, n=25, seed=3)
    b = charts.sample_passengers(spark, sf001, n=25, seed=3)
    assert a.count() == 25 and a.select("passenger_id").distinct().count() == 25
    assert sorted(a.collect()) == sorted(b.collect())


def test_backed_returns_matches_greedy(spark, sf001):
    import pandas as pd

    from tallyframe.plans import shop

    got = {r["stock_code"]: (r["returns"], r["backed"]) for r in shop.backed_returns(spark, sf001).collect()}
    p = pd.read_parquet(os.path.join(sf001, "purchases.parquet")).drop_duplicates(["invoice_id", "line_no"])
    p = p[p.quantity.notna() & (p.quantity != 0)]
    for code, g in p.groupby("stock_code"):
        returns = sorted((-g.quantity[g.quantity < 0]).tolist(), reverse=True)
        if not returns:
            assert code not in got
            continue
        pool = sorted(g.quantity[g.quantity > 0].tolist())
        served = 0
        for r in returns:
            i = next((k for k, v in enumerate(pool) if v >= r), None)
            if i is not None:
                pool.pop(i)
                served += 1
        assert got[code] == (len(returns), served)
