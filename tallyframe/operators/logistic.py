"""Logistic regression by greatest likelihood from grouped sums."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.sources.scratch import written

MOST_STEPS = 100


def _reduced(rows: Sequence[Sequence[Fraction]]) -> tuple[list[list[Fraction]], list[int]]:
    """Reduced row echelon form without zero rows, and its pivot columns."""
    rows, pivots, done = [list(r) for r in rows], [], 0
    for column in range(len(rows[0]) if rows else 0):
        pivot = next((i for i in range(done, len(rows)) if rows[i][column]), None)
        if pivot is None:
            continue
        rows[done], rows[pivot] = rows[pivot], rows[done]
        rows[done] = [x / rows[done][column] for x in rows[done]]
        for i, row in enumerate(rows):
            if i != done and row[column]:
                rows[i] = [x - row[column] * y for x, y in zip(row, rows[done], strict=True)]
        pivots.append(column)
        done += 1
    return rows[:done], pivots


def has_finite_maximum(points: Sequence[tuple[Sequence[float], bool]]) -> bool:
    """Whether a logistic model of these points has one finite most likely fit.

    It has none if the columns depend on each other linearly, or if some plane
    has all points of one outcome on its one side and all others on the other
    (points on the plane allowed). Such planes form a cone; if there are any, one
    lies at an edge of it and passes through as many independent points as there
    are columns less one, so those planes are tried. Those that seem to part the
    outcomes are checked in exact arithmetic.
    """
    signed = sorted({tuple(Fraction(x) * (1 if outcome else -1) for x in point) for point, outcome in points})
    if not signed or len(_reduced(signed)[1]) < len(signed[0]):
        return False
    width = len(signed[0])
    near = np.array(signed, dtype=float)
    near /= np.abs(near).max(axis=0)
    chosen = np.array(list(combinations(range(len(signed)), width - 1)))
    # The plane through each choice of points, up to rounding, from its minors.
    minors = [np.linalg.det(np.delete(near[chosen], c, axis=2)) * (-1) ** c for c in range(width)]
    planes = np.stack(minors, axis=1)
    lengths = np.linalg.norm(planes, axis=1)
    sides = planes[lengths > 1e-12] / lengths[lengths > 1e-12, None] @ near.T
    suspect = (sides.min(axis=1) > -1e-7) | (sides.max(axis=1) < 1e-7)
    return not any(_parts_outcomes([signed[i] for i in c], signed) for c in chosen[lengths > 1e-12][suspect])


def _parts_outcomes(chosen: Sequence[Sequence[Fraction]], signed: Sequence[Sequence[Fraction]]) -> bool:
    """Whether no two points lie on different sides of the plane through the chosen ones."""
    width = len(signed[0])
    rows, pivots = _reduced(chosen)
    if len(pivots) < width - 1:
        return False
    free = next(c for c in range(width) if c not in pivots)
    plane = [Fraction(c == free) for c in range(width)]
    for row, column in zip(rows, pivots, strict=True):
        plane[column] = -row[free]
    sides = [sum(a * b for a, b in zip(plane, point, strict=True)) for point in signed]
    return min(sides) >= 0 or max(sides) <= 0


def fit_logistic(rows: DataFrame, outcome: str, number: str, flags: Sequence[str]) -> dict[str, tuple[float, float]] | None:
    """Coefficients and standard errors for ``intercept``, ``number`` and ``flags``.

    ``outcome`` and ``flags`` hold 0 or 1, ``number`` a finite double; rows with a
    null take no part. Returns None if no single finite maximum exists, as for an
    empty input. Meant for a handful of flags.

    Rows are first counted per distinct pattern. Each Newton step then sums the
    gradient and the second derivatives over patterns on Spark; only these sums,
    whose number depends on the columns alone, reach its driver. Whether a
    maximum exists is decided by the extremes of ``number`` per flags and outcome.
    """
    columns = [number, *flags]
    patterns = written(rows.dropna(subset=[outcome, *columns]).where(~F.isnan(number)).groupBy(*columns).agg(
        F.count("*").cast("double").alias("_n"), F.sum(outcome).cast("double").alias("_hits")), "patterns")
    with_outcome = patterns.select(*columns, F.explode(F.array(
        F.when(F.col("_hits") > 0, F.lit(True)), F.when(F.col("_hits") < F.col("_n"), F.lit(False)))).alias("_hit"))
    extremes = with_outcome.where("_hit is not null").groupBy(*flags, "_hit").agg(
        F.min(number).alias("_low"), F.max(number).alias("_high")).collect()
    points = [((1, row[end], *[row[f] for f in flags]), row["_hit"]) for row in extremes for end in ("_low", "_high")]
    if not has_finite_maximum(points):
        return None

    terms = [F.lit(1.0), *[F.col(c).cast("double") for c in columns]]
    size = len(terms)
    upper = [(i, j) for i in range(size) for j in range(i, size)]

    def sums_at(at: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Log likelihood, gradient and negative second derivatives."""
        score = sum((t * F.lit(float(b)) for t, b in zip(terms, at, strict=True)), F.lit(0.0))
        # log(1 + e^s) without overflow, and the chance of an outcome of 1.
        log_sum = F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score)))
        chance = F.lit(1.0) / (F.lit(1.0) + F.exp(-score))
        fitted = patterns.select("*", score.alias("_s"), log_sum.alias("_l"), chance.alias("_p"))
        weight = F.col("_n") * F.col("_p") * (F.lit(1.0) - F.col("_p"))
        row = fitted.agg(
            F.sum(F.col("_hits") * F.col("_s") - F.col("_n") * F.col("_l")),
            *[F.sum((F.col("_hits") - F.col("_n") * F.col("_p")) * t) for t in terms],
            *[F.sum(weight * terms[i] * terms[j]) for i, j in upper]).first()
        bend = np.zeros((size, size))
        for (i, j), value in zip(upper, row[1 + size:], strict=True):
            bend[i, j] = bend[j, i] = value
        return row[0], np.array(row[1:1 + size]), bend

    at = np.zeros(size)
    likelihood, slope, bend = sums_at(at)
    for _ in range(MOST_STEPS):
        step = np.linalg.solve(bend, slope)
        # Half the gain that the step promises; below this it is lost in rounding.
        if slope @ step < 1e-18 * max(1.0, abs(likelihood)):
            break
        new = sums_at(at + step)
        while new[0] < likelihood - 1e-12 * abs(likelihood):
            step = step / 2
            new = sums_at(at + step)
        at, (likelihood, slope, bend) = at + step, new
    errors = np.sqrt(np.diag(np.linalg.inv(bend)))
    return {name: (float(b), float(e)) for name, b, e in zip(["intercept", *columns], at, errors, strict=True)}
