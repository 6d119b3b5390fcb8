"""Text helpers, distribution tails and statistical tests on small made-up data."""

from __future__ import annotations

import math

import pytest
from tallyframe.functions.text import (
    is_valid_email,
    leading_street_token,
    sentence_case,
    whole_word_count,
)
from tallyframe.operators import inference as inf


def test_sentence_case_keeps_spaces_nulls_and_is_idempotent(spark):
    df = spark.createDataFrame([(1, "jOHN"), (2, " anna"), (3, None), (4, ""), (5, "élodie")], "i int, s string")
    once = df.select("i", sentence_case("s").alias("s"))
    twice = once.select("i", sentence_case("s").alias("s"))
    got = dict(once.collect())
    assert got == {1: "John", 2: " anna", 3: None, 4: "", 5: "Élodie"}
    assert dict(twice.collect()) == got


def test_email_rules(spark):
    # Made-up addresses for the test.
    cases = [("a.b-c_1@mailbox.test", True), ("1ab@mailbox.test", False), ("ab@MAILBOX.TEST", False),
             ("a#b@mailbox.test", False), ("ab@mailbox.test.org", False), ("ab", False), (None, False),
             ("ab@mailboxxtest", False)]
    df = spark.createDataFrame(cases, "e string, ok boolean")
    got = df.select("ok", is_valid_email("e", "mailbox.test").alias("v")).collect()
    assert all(r["ok"] == r["v"] for r in got)


def test_street_token_and_whole_words(spark):
    df = spark.createDataFrame([("12 Main St", "Coffee, coffee! decoffee café coffee_x COFFEE")], "a string, t string")
    r = df.select(leading_street_token("a").alias("s"), whole_word_count("t", "coffee").alias("n")).first()
    assert r["s"] == "main" and r["n"] == 3


def test_shapiro_wilk_known_sample(spark):
    x = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = spark.createDataFrame([(1, float(v)) for v in x], "g int, v double")
    r = inf.shapiro_wilk(df, "v", ["g"]).first()
    assert math.isclose(r["statistic"], 0.7888, abs_tol=5e-4)
    assert math.isclose(r["p_value"], 0.0067, abs_tol=5e-4)


def test_chi2_independence_uses_yates_for_two_by_two(spark):
    rows = [("m", 0)] * 30 + [("m", 1)] * 10 + [("f", 0)] * 12 + [("f", 1)] * 20 + [(None, 1)]
    df = spark.createDataFrame(rows, "s string, y int")
    obs = {("m", 0): 30, ("m", 1): 10, ("f", 0): 12, ("f", 1): 20}
    n = 72
    rt = {"m": 40, "f": 32}
    ct = {0: 42, 1: 30}
    stat = sum((max(abs(o - rt[a] * ct[b] / n) - 0.5, 0)) ** 2 / (rt[a] * ct[b] / n) for (a, b), o in obs.items())
    r = inf.chi2_independence(df, "s", "y").first()
    assert math.isclose(r["statistic"], stat, rel_tol=1e-12) and r["df"] == 1


def test_degenerate_groups_give_nulls_not_errors(spark):
    # One group, constant values, and an empty category list: no division errors.
    df = spark.createDataFrame([(1, 5.0), (1, 5.0), (1, 5.0)], "g int, v double")
    assert inf.anova_one_way(df, "v", "g").first()["statistic"] is None
    assert inf.tukey_hsd(df, "v", "g").count() == 0
    two = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 5.0), (2, 5.0)], "g int, v double")
    row = inf.tukey_hsd(two, "v", "g").first()
    assert row["meandiff"] == 0.0 and row["p_adj"] is None
    assert inf.shapiro_wilk(df, "v", ["g"]).first()["statistic"] is None
    cats = spark.createDataFrame([("X",)], "c string")
    r = inf.chi2_goodness_of_fit(cats, "c", {"S": 1.0, "C": 1.0}).first()
    assert r["k"] == 2 and r["statistic"] is None
    one = inf.t_test_one_sample(df, "v", ["g"], 3.0).first()
    assert one["statistic"] is None and one["p_value"] is None


def test_tiny_groups_give_null_intervals_and_tests(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 1.0), (2, 3.0)], "g int, v double")
    ci = {r["g"]: r for r in inf.mean_ci_t(df, "v", ["g"]).collect()}
    assert ci[1]["lower"] is None and ci[1]["upper"] is None and ci[2]["lower"] is not None
    t = {r["g"]: r for r in inf.t_test_one_sample(df, "v", ["g"], 0.0).collect()}
    assert t[1]["p_value"] is None and t[2]["p_value"] is not None
    tk = inf.tukey_hsd(df, "v", "g").first()
    assert tk["p_adj"] is None or 0 <= tk["p_adj"] <= 1
