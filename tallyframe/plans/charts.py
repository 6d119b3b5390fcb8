"""Chart data over the passenger manifest ``passengers``.

Each query returns the table a plotting tool would be handed: histogram
bins, correlation cells, pie slices, density lattices, pivots, stacks,
facets and sampled scatter points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.grouping import shares, stack_offsets, zero_filled_counts
from tallyframe.operators.profiling import (
    correlation_matrix as correlation_matrix_op,
    density_grid as density_grid_op,
    histogram as histogram_op,
    numeric_columns,
    numeric_summary as numeric_summary_op,
)
from tallyframe.operators.reshape import pivot_wide
from tallyframe.operators.sampling import sample_per_stratum
from tallyframe.sources.tables import read_table

CLASSES = (1, 2, 3)


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width fare histogram per class over each class's own range."""
    return histogram_op(_passengers(spark, data_dir), "fare", ["pclass"], bins)


HISTOGRAM_SQL = """
WITH v AS (SELECT pclass, fare FROM passengers WHERE fare IS NOT NULL),
r AS (SELECT pclass, CASE WHEN min(fare) = max(fare) THEN min(fare) - 0.5 ELSE min(fare) END AS lo,
             CASE WHEN min(fare) = max(fare) THEN max(fare) + 0.5 ELSE max(fare) END AS hi FROM v GROUP BY 1),
s AS (SELECT r.pclass, b.bin, r.lo + (b.bin - 1) * ((r.hi - r.lo) / 10) AS blo,
             r.lo + b.bin * ((r.hi - r.lo) / 10) AS bhi
      FROM r CROSS JOIN (SELECT range + 1 AS bin FROM range(10)) b)
SELECT s.pclass, CAST(s.bin AS INTEGER) AS bin, s.blo AS lo, s.bhi AS hi, CAST(count(v.fare) AS BIGINT) AS count,
       avg(v.fare) AS mean
FROM s LEFT JOIN v ON v.pclass = s.pclass AND v.fare >= s.blo AND (v.fare < s.bhi OR s.bin = 10)
GROUP BY 1, 2, 3, 4
"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric passenger columns."""
    p = _passengers(spark, data_dir)
    return correlation_matrix_op(p, numeric_columns(p, exclude=["passenger_id"]))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie slices of embarkation port: count and percent of all rows."""
    return shares(_passengers(spark, data_dir), "embarked")


CATEGORY_SHARES_SQL = """
SELECT embarked AS value, CAST(count(*) AS BIGINT) AS count,
       100.0 * count(*) / (SELECT count(*) FROM passengers) AS percent
FROM passengers GROUP BY 1
"""


def density_grid(spark: SparkSession, data_dir: str, grid: int = 50) -> DataFrame:
    """Gaussian kernel density of (age, fare) on a regular lattice."""
    return density_grid_op(_passengers(spark, data_dir), "age", "fare", grid)


DENSITY_GRID_SQL = """
WITH p AS (SELECT age AS x, fare AS y FROM passengers WHERE age IS NOT NULL AND fare IS NOT NULL),
m AS (SELECT count(*) AS n, min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1,
             var_samp(x) * pow(count(*), -1.0/3) AS a, covar_samp(x, y) * pow(count(*), -1.0/3) AS b,
             var_samp(y) * pow(count(*), -1.0/3) AS c FROM p),
h AS (SELECT *, a * c - b * b AS det FROM m),
g AS (SELECT CASE WHEN i = 49 THEN x1 ELSE x0 + i * ((x1 - x0) / 49) END AS gx,
             CASE WHEN j = 49 THEN y1 ELSE y0 + j * ((y1 - y0) / 49) END AS gy
      FROM h, (SELECT range AS i FROM range(50)), (SELECT range AS j FROM range(50)))
SELECT g.gx AS x, g.gy AS y,
       CASE WHEN max(h.det) > 0 THEN
         sum(exp(-0.5 * ((h.c * (g.gx - p.x) * (g.gx - p.x) - 2 * h.b * (g.gx - p.x) * (g.gy - p.y)
                          + h.a * (g.gy - p.y) * (g.gy - p.y)) / h.det)))
         / (2 * pi() * sqrt(max(h.det)) * max(h.n)) END AS density
FROM g, p, h GROUP BY 1, 2
"""


def survival_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with a ticket per survival outcome, one column per class;
    a cell without rows is null."""
    p = _passengers(spark, data_dir)
    cells = []
    for k in CLASSES:
        in_class = F.col("pclass") == k
        cells.append(F.when(F.count_if(in_class) > 0, F.count(F.when(in_class, F.col("ticket"))))
                     .alias(f"class_{k}"))
    return p.groupBy("survived").agg(*cells)


SURVIVAL_COUNT_PIVOT_SQL = """
SELECT survived,
  CAST(CASE WHEN count(*) FILTER (WHERE pclass = 1) > 0 THEN count(ticket) FILTER (WHERE pclass = 1) END AS BIGINT) AS class_1,
  CAST(CASE WHEN count(*) FILTER (WHERE pclass = 2) > 0 THEN count(ticket) FILTER (WHERE pclass = 2) END AS BIGINT) AS class_2,
  CAST(CASE WHEN count(*) FILTER (WHERE pclass = 3) > 0 THEN count(ticket) FILTER (WHERE pclass = 3) END AS BIGINT) AS class_3
FROM passengers GROUP BY 1
"""


def mean_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare per sex (rows) and class (columns), rounded half-even to 2 places."""
    p = _passengers(spark, data_dir).where(F.col("fare").isNotNull())
    return pivot_wide(p, ["sex"], "pclass", CLASSES, F.bround(F.avg("fare"), 2),
                      [f"class_{k}" for k in CLASSES])


MEAN_MATRIX_SQL = """
SELECT sex, round_even(avg(fare) FILTER (WHERE pclass = 1), 2) AS class_1,
       round_even(avg(fare) FILTER (WHERE pclass = 2), 2) AS class_2,
       round_even(avg(fare) FILTER (WHERE pclass = 3), 2) AS class_3
FROM passengers WHERE fare IS NOT NULL GROUP BY 1
"""


def stacked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts per class and port with the bottom of each stacked segment."""
    p = _passengers(spark, data_dir).where(F.col("embarked").isNotNull())
    counts = zero_filled_counts(p, "pclass", "embarked")
    return stack_offsets(counts, "pclass", "embarked").select("pclass", "embarked", "count", "bottom")


STACKED_COUNTS_SQL = """
WITH p AS (SELECT * FROM passengers WHERE embarked IS NOT NULL),
g AS (SELECT c.pclass, e.embarked FROM (SELECT DISTINCT pclass FROM p) c, (SELECT DISTINCT embarked FROM p) e),
n AS (SELECT g.pclass, g.embarked, count(p.passenger_id) AS cnt FROM g
      LEFT JOIN p ON p.pclass = g.pclass AND p.embarked = g.embarked GROUP BY 1, 2)
SELECT pclass, embarked, CAST(cnt AS BIGINT) AS count,
       CAST(coalesce(sum(cnt) OVER (PARTITION BY pclass ORDER BY embarked ROWS BETWEEN UNBOUNDED PRECEDING
            AND 1 PRECEDING), 0) AS BIGINT) AS bottom
FROM n
"""


def top_facets(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Passenger rows of the ``k`` most frequent embarkation ports."""
    p = _passengers(spark, data_dir)
    top = (p.where(F.col("embarked").isNotNull()).groupBy("embarked").count()
           .orderBy(F.col("count").desc(), "embarked").limit(k).select("embarked"))
    return (p.join(F.broadcast(top), "embarked", "left_semi")  # at most k rows
            .select("passenger_id", "embarked", "age", "fare"))


TOP_FACETS_SQL = """
SELECT passenger_id, embarked, age, fare FROM passengers WHERE embarked IN (
  SELECT embarked FROM passengers WHERE embarked IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, embarked LIMIT 4)
"""


def scatter_series(spark: SparkSession, data_dir: str, max_points: int = 200,
                   seed: int = 7) -> DataFrame:
    """Age-fare points per class, at most ``max_points`` per class (a
    reproducible hash sample), each with its class means as reference lines.

    The means are over all of the class's complete rows, not just the sample.
    """
    p = _passengers(spark, data_dir).where(F.col("age").isNotNull() & F.col("fare").isNotNull())
    means = p.groupBy("pclass").agg(F.avg("age").alias("mean_age"), F.avg("fare").alias("mean_fare"),
                                    F.count("*").alias("class_rows"))
    points = sample_per_stratum(p, ["pclass"], "passenger_id", max_points, seed)
    return (points.join(means, "pclass")
            .select("pclass", "passenger_id", "age", "fare", "mean_age", "mean_fare", "class_rows"))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sd, min, quartiles and max of every numeric passenger column."""
    return numeric_summary_op(_passengers(spark, data_dir))


NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean,
       stddev_samp({c}) AS sd, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25,
       quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max
FROM passengers"""
    for c in ["passenger_id", "survived", "pclass", "age", "sib_sp", "parch", "fare"])


def stratified_sample(spark: SparkSession, data_dir: str, n: int = 25, seed: int = 42,
                      stratum: str = "pclass") -> DataFrame:
    """Exactly min(n, size) passengers per stratum, reproducible for a seed."""
    return sample_per_stratum(_passengers(spark, data_dir), [stratum], "passenger_id", n, seed)


_CORRELATED = ["survived", "pclass", "age", "sib_sp", "parch", "fare"]

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b,
       CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0
             AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0
            THEN corr({a}, {b}) END AS r
FROM passengers"""
    for a in _CORRELATED for b in _CORRELATED)


def class_mean_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar heights and labels: mean fare per class and its half-even rounded label."""
    p = _passengers(spark, data_dir).where(F.col("fare").isNotNull())
    means = p.groupBy("pclass").agg(F.avg("fare").alias("mean_fare"))
    return means.select("pclass", "mean_fare", F.format_number(F.bround("mean_fare", 2), 2).alias("label"))


CLASS_MEAN_FARES_SQL = """
SELECT pclass, avg(fare) AS mean_fare, printf('%,.2f', round_even(avg(fare), 2)) AS label
FROM passengers WHERE fare IS NOT NULL GROUP BY 1
"""


def sample_passengers(spark: SparkSession, data_dir: str, n: int = 25, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) passengers drawn without replacement, reproducible
    for a seed (the per-group limit runs map-side before one small sort)."""
    return sample_per_stratum(_passengers(spark, data_dir), [], "passenger_id", n, seed)
