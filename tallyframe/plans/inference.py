"""Confidence intervals and hypothesis tests over the passenger manifest
(and the staff change feed for the paired test)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import inference as inf
from tallyframe.operators.logistic import fit_logistic
from tallyframe.operators.sampling import sample_per_stratum
from tallyframe.sources.tables import read_table, unique_rows


def _passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def mean_ci_z(spark: SparkSession, data_dir: str, sigma: float = 14.0,
              level: float = 0.95) -> DataFrame:
    """Interval for the mean age per class with known deviation ``sigma``."""
    return inf.mean_ci_z(_passengers(spark, data_dir), "age", ["pclass"], sigma, level)


MEAN_CI_Z_SQL = """
SELECT pclass, CAST(count(age) AS BIGINT) AS n, avg(age) AS mean,
       avg(age) - 1.959963984540054 * 14.0 / sqrt(count(age)) AS lower,
       avg(age) + 1.959963984540054 * 14.0 / sqrt(count(age)) AS upper
FROM passengers WHERE age IS NOT NULL GROUP BY 1
"""


def mean_ci_t(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Interval for the mean fare per class from the sample deviation."""
    return inf.mean_ci_t(_passengers(spark, data_dir), "fare", ["pclass"], level)


def z_test_mean(spark: SparkSession, data_dir: str, mu: float = 30.0, sigma: float = 14.0,
                alpha: float = 0.05, alternative: str = "two-sided") -> DataFrame:
    """z test of mean age per sex against ``mu`` with known deviation."""
    return inf.z_test_mean(_passengers(spark, data_dir), "age", ["sex"], mu, sigma, alpha, alternative)


def proportion_z_test(spark: SparkSession, data_dir: str, p0: float = 0.4, alpha: float = 0.05,
                      alternative: str = "two-sided") -> DataFrame:
    """z test of the survival share per class against ``p0``."""
    return inf.proportion_z_test(_passengers(spark, data_dir), F.col("survived") == 1, ["pclass"],
                                 p0, alpha, alternative)


def t_test_one_sample(spark: SparkSession, data_dir: str, mu: float = 30.0,
                      alpha: float = 0.05) -> DataFrame:
    """Two-sided t test of mean age per class against ``mu``."""
    return inf.t_test_one_sample(_passengers(spark, data_dir), "age", ["pclass"], mu, alpha)


def t_test_two_sample(spark: SparkSession, data_dir: str, method: str = "default") -> DataFrame:
    """t test of mean fare between first and second class."""
    return inf.t_test_two_sample(_passengers(spark, data_dir), "fare", "pclass", 1, 2, method)


def levene_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal fare variances across classes (deviations from group medians)."""
    return inf.levene_test(_passengers(spark, data_dir), "fare", "pclass")


def anova_one_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of age across classes."""
    return inf.anova_one_way(_passengers(spark, data_dir), "age", "pclass")


# Embarkation ports tested for equal frequency.
PORTS = {"S": 1.0, "C": 1.0, "Q": 1.0}


def chi2_goodness_of_fit(spark: SparkSession, data_dir: str, expected: dict | None = None) -> DataFrame:
    """Chi-square test that embarkation ports are equally frequent."""
    return inf.chi2_goodness_of_fit(_passengers(spark, data_dir), "embarked", expected or PORTS)


def chi2_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence between sex and survival."""
    return inf.chi2_independence(_passengers(spark, data_dir), "sex", "survived")


def tukey_hsd(spark: SparkSession, data_dir: str, alpha: float = 0.05) -> DataFrame:
    """Pairwise comparisons of mean age between classes (Tukey HSD)."""
    return inf.tukey_hsd(_passengers(spark, data_dir), "age", "pclass", alpha)


def shapiro_wilk(spark: SparkSession, data_dir: str, n: int | None = 25, seed: int = 42) -> DataFrame:
    """Shapiro-Wilk normality test of age per class, on a reproducible sample
    of ``n`` rows per class (all rows when ``n`` is None; at most 5000)."""
    p = _passengers(spark, data_dir).where(F.col("age").isNotNull())
    sample = p if n is None else sample_per_stratum(p, ["pclass"], "passenger_id", n, seed)
    return inf.shapiro_wilk(sample, "age", ["pclass"])


def salary_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per changed employee: snapshot salary and the salary of their last upsert."""
    changes = unique_rows(read_table(spark, data_dir, "staff_changes"), ["change_id"])
    upserts = changes.where(F.lower(F.trim("op")) == "upsert")
    last = upserts.groupBy("staff_id").agg(
        F.max_by("salary", F.struct("changed_at", "change_id")).alias("after"))
    staff = read_table(spark, data_dir, "staff").select("staff_id", F.col("salary").alias("before"))
    return staff.join(last, "staff_id")


def t_test_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paired t test of salary before and after the change feed."""
    return inf.paired_t_test(salary_before_after(spark, data_dir), "before", "after")


def survival_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of age, sex and class on the odds of survival, each adjusted for the others.

    Five terms with coefficient, standard error and odds ratio; nulls if the data
    do not determine a finite fit. First class and women are the base.
    """
    return survival_odds(_passengers(spark, data_dir))


def survival_odds(passengers: DataFrame) -> DataFrame:
    """:func:`survival_odds_model` of a passenger table that is given."""
    terms = ["age", "male", "class_2", "class_3"]
    rows = passengers.select(
        "survived", F.col("age").cast("double").alias("age"), F.col("sex").eqNullSafe("male").cast("int").alias("male"),
        *[F.col("pclass").eqNullSafe(k).cast("int").alias(f"class_{k}") for k in (2, 3)])
    fit = fit_logistic(rows, "survived", "age", terms[1:]) or {}
    out = [(name, *fit.get(name, (None, None))) for name in ["intercept", *terms]]
    return passengers.sparkSession.createDataFrame(out, "term string, coefficient double, std_error double").withColumn(
        "odds_ratio", F.exp("coefficient"))
