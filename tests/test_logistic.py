"""The survival model against a plain Newton fit, and data without a finite fit (all rows made up)."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tallyframe.plans.inference import survival_odds

SCHEMA = "survived int, age double, sex string, pclass int, node string"


def _manifest(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_equals_newton_on_single_rows(spark):
    rng = random.Random(9)
    rows = [(int(rng.random() < 0.5), rng.randrange(800) / 10, rng.choice(["male", "female"]), rng.choice([1, 2, 3])) for _ in range(400)]
    x = np.array([(1, a, s == "male", c == 2, c == 3) for _, a, s, c in rows], dtype=float)
    y, at = np.array([r[0] for r in rows]), np.zeros(5)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ at))
        inverse = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
        at = at + inverse @ (x.T @ (y - p))
    got = survival_odds(_manifest(spark, rows + [(1, None, "male", 1)] * 50)).collect()
    assert [r["term"] for r in got] == ["intercept", "age", "male", "class_2", "class_3"]
    assert [r["coefficient"] for r in got] == pytest.approx(list(at), rel=1e-8)
    assert [r["std_error"] for r in got] == pytest.approx(list(np.sqrt(np.diag(inverse))), rel=1e-8)
    assert [r["odds_ratio"] for r in got] == pytest.approx(list(np.exp(at)), rel=1e-8)
    fitted = 1 / (1 + np.exp(-x @ [r["coefficient"] for r in got]))
    assert fitted.sum() == pytest.approx(y.sum())


MIXED = [(s, a, sex, c) for s in (0, 1) for a in (20.5, 40.0) for sex in ("male", "female") for c in (1, 2, 3)]


@pytest.mark.parametrize("rows", [
    [],
    [(1, 30.0, "male", 1), (1, 20.0, "female", 2)],                      # one outcome only
    [r for r in MIXED if r[3] != 3],                                      # a class without rows
    [(s, 30.0, sex, c) for s, _, sex, c in MIXED],                        # one age: depends on the constant
    [(int(a > 30), a, sex, c) for _, a, sex, c in MIXED],                 # age decides
    [r for r in MIXED if not (r[0] == 0 and r[2] == "female")],           # all women survive, men do or do not
], ids=["empty", "one outcome", "no third class", "one age", "separated", "partly separated"])
def test_no_finite_fit_gives_nulls(spark, rows):
    got = survival_odds(_manifest(spark, rows)).collect()
    assert len(got) == 5
    assert all(r["coefficient"] is None and r["std_error"] is None and r["odds_ratio"] is None for r in got)


def test_overlap_by_one_row_gives_a_fit(spark):
    rows = [r for r in MIXED if not (r[0] == 0 and r[2] == "female")] + [(0, 20.5, "female", 1)]
    assert all(r["coefficient"] is not None for r in survival_odds(_manifest(spark, rows)).collect())
