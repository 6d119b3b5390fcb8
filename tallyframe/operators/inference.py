"""Confidence intervals and hypothesis tests over raw rows.

Spark reduces the rows to a few statistics per group (count, mean, sample
variance, or cell counts) with partial aggregation; the tail probability is
then applied to those few aggregated rows. No test ever brings raw rows to
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.profiling import exact_group_quantiles
from tallyframe.functions.distributions import (
    chi2_upper,
    f_upper,
    normal_cdf,
    normal_quantile,
    normal_sf,
    studentized_range_quantile,
    studentized_range_upper,
    t_quantile,
    t_two_sided_p,
)


def _v(value: str) -> Column:
    return F.col(value).cast("double")


def group_moments(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """n, mean and sample deviation of non-null ``value`` per group."""
    data = df.where(F.col(value).isNotNull())
    grouped = data.groupBy(*by) if by else data.groupBy()
    return grouped.agg(F.count("*").alias("n"), F.avg(_v(value)).alias("mean"),
                       F.stddev_samp(_v(value)).alias("sd"))


def mean_ci_z(df: DataFrame, value: str, by: Sequence[str], sigma: float,
              level: float = 0.95) -> DataFrame:
    """mean -/+ z * sigma / sqrt(n) with a known deviation ``sigma``."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    m = group_moments(df, value, by)
    half = F.lit(z * sigma) / F.sqrt(F.col("n"))
    return m.select(*by, "n", "mean", (F.col("mean") - half).alias("lower"),
                    (F.col("mean") + half).alias("upper"))


def mean_ci_t(df: DataFrame, value: str, by: Sequence[str], level: float = 0.95) -> DataFrame:
    """mean -/+ t(n - 1) * s / sqrt(n); null bounds when n < 2."""
    m = group_moments(df, value, by)
    t = t_quantile(F.lit((1 + level) / 2), F.col("n") - 1)
    half = F.when(F.col("n") >= 2, t * F.col("sd") / F.sqrt(F.col("n")))
    return m.select(*by, "n", "mean", "sd", (F.col("mean") - half).alias("lower"),
                    (F.col("mean") + half).alias("upper"))


def z_test_mean(df: DataFrame, value: str, by: Sequence[str], mu: float, sigma: float,
                alpha: float = 0.05, alternative: str = "two-sided") -> DataFrame:
    """One-sample z test of the mean with known deviation."""
    m = group_moments(df, value, by)
    z = (F.col("mean") - F.lit(mu)) / (F.lit(sigma) / F.sqrt(F.col("n")))
    if alternative == "two-sided":
        crit, p = NormalDist().inv_cdf(1 - alpha / 2), F.lit(2.0) * normal_sf(F.abs(z))
    elif alternative == "greater":
        crit, p = NormalDist().inv_cdf(1 - alpha), normal_sf(z)
    else:
        raise ValueError(f"unknown alternative {alternative!r}")
    out = m.select(*by, "n", z.alias("statistic"), F.lit(crit).alias("critical"), p.alias("p_value"))
    return out.withColumn("reject", F.col("p_value") < alpha)


def proportion_z_test(df: DataFrame, condition: Column, by: Sequence[str], p0: float,
                      alpha: float = 0.05, alternative: str = "two-sided") -> DataFrame:
    """One-sample z test of a proportion, no continuity correction."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    counts = grouped.agg(F.count("*").alias("n"), F.count_if(condition).alias("successes"))
    z = (F.col("successes") / F.col("n") - F.lit(p0)) / F.sqrt(F.lit(p0 * (1 - p0)) / F.col("n"))
    if alternative == "two-sided":
        p = F.lit(2.0) * normal_sf(F.abs(z))
    elif alternative == "less":
        p = normal_cdf(z)
    else:
        raise ValueError(f"unknown alternative {alternative!r}")
    out = counts.select(*by, "n", "successes", z.alias("statistic"), p.alias("p_value"))
    return out.withColumn("reject", F.col("p_value") < alpha)


def t_test_one_sample(df: DataFrame, value: str, by: Sequence[str], mu: float,
                      alpha: float = 0.05) -> DataFrame:
    """Two-sided one-sample t test; null statistic when n < 2 or s = 0."""
    m = group_moments(df, value, by)
    ok = (F.col("n") >= 2) & (F.col("sd") > 0)
    t = F.when(ok, (F.col("mean") - F.lit(mu)) / (F.col("sd") / F.sqrt(F.col("n"))))
    out = m.select(*by, "n", t.alias("statistic"), (F.col("n") - 1).alias("df"))
    out = out.withColumn("p_value", t_two_sided_p(F.col("statistic"), F.col("df")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def t_test_two_sample(df: DataFrame, value: str, group: str, a, b, method: str = "default",
                      alpha: float = 0.05) -> DataFrame:
    """Two-sample t test between groups ``a`` and ``b`` of ``group``.

    ``default``: unpooled standard error with n1 + n2 - 2 degrees of freedom;
    ``welch``: unpooled with Welch-Satterthwaite df; ``pooled``: pooled variance.
    """
    data = df.where(F.col(value).isNotNull() & F.col(group).isin(a, b))
    ga, gb = F.col(group) == a, F.col(group) == b
    s = data.agg(F.count_if(ga).alias("n1"), F.count_if(gb).alias("n2"),
                 F.avg(F.when(ga, _v(value))).alias("m1"), F.avg(F.when(gb, _v(value))).alias("m2"),
                 F.var_samp(F.when(ga, _v(value))).alias("v1"), F.var_samp(F.when(gb, _v(value))).alias("v2"))
    n1, n2, v1, v2 = F.col("n1"), F.col("n2"), F.col("v1"), F.col("v2")
    se1, se2 = F.try_divide(v1, n1), F.try_divide(v2, n2)
    se2_unpooled = se1 + se2
    diff = F.col("m1") - F.col("m2")
    if method in ("default", "welch"):
        t = F.try_divide(diff, F.sqrt(se2_unpooled))
    elif method == "pooled":
        sp2 = F.try_divide((n1 - 1) * v1 + (n2 - 1) * v2, n1 + n2 - 2)
        t = F.try_divide(diff, F.sqrt(sp2 * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2))))
    else:
        raise ValueError(f"unknown method {method!r}")
    if method == "welch":
        dof = F.try_divide(se2_unpooled * se2_unpooled,
                           F.try_divide(se1 * se1, n1 - 1) + F.try_divide(se2 * se2, n2 - 1))
    else:
        dof = (n1 + n2 - 2).cast("double")
    out = s.select("n1", "n2", t.alias("statistic"), dof.alias("df"))
    out = out.withColumn("p_value", t_two_sided_p(F.col("statistic"), F.col("df")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def paired_t_test(pairs: DataFrame, before: str, after: str, alpha: float = 0.05) -> DataFrame:
    """t test of the mean of after - before; null statistic when the
    differences have no spread."""
    d = (F.col(after) - F.col(before)).cast("double")
    s = pairs.where(F.col(before).isNotNull() & F.col(after).isNotNull()).agg(
        F.count("*").alias("n"), F.avg(d).alias("mean_diff"), F.stddev_samp(d).alias("_sd"))
    t = F.when(F.col("_sd") > 0, F.col("mean_diff") / (F.col("_sd") / F.sqrt(F.col("n"))))
    out = s.select("n", "mean_diff", t.alias("statistic"), (F.col("n") - 1).alias("df"))
    out = out.withColumn("p_value", t_two_sided_p(F.col("statistic"), F.col("df")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def anova_one_way(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """One-way ANOVA F = (SSB / (k - 1)) / (SSW / (N - k)).

    One aggregate per group (n, mean, variance), then one aggregate over the
    k group rows.
    """
    g = (df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
         .groupBy(group).agg(F.count("*").alias("n"), F.avg(_v(value)).alias("m"),
                             F.coalesce(F.var_samp(_v(value)), F.lit(0.0)).alias("v")))
    grand = g.agg(F.try_divide(F.sum(F.col("n") * F.col("m")), F.sum("n"))).scalar()
    parts = g.withColumn("_gm", grand).agg(
        F.count("*").alias("_groups"), F.sum("n").alias("_total"),
        F.sum(F.col("n") * (F.col("m") - F.col("_gm")) * (F.col("m") - F.col("_gm"))).alias("ssb"),
        F.sum((F.col("n") - 1) * F.col("v")).alias("ssw"))
    df1, df2 = F.col("_groups") - 1, F.col("_total") - F.col("_groups")
    f = F.try_divide(F.try_divide(F.col("ssb"), df1), F.try_divide(F.col("ssw"), df2))
    out = parts.select(f.alias("statistic"), df1.cast("long").alias("df1"), df2.cast("long").alias("df2"))
    out = out.withColumn("p_value", f_upper(F.col("statistic"), F.col("df1"), F.col("df2")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def levene_test(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """Levene's test with group medians (Brown-Forsythe): ANOVA of |v - median|."""
    data = df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    med = exact_group_quantiles(data, value, [group], [0.5]).withColumnRenamed("q0", "_med")
    z = data.join(med, group).select(group, F.abs(_v(value) - F.col("_med")).alias("_z"))
    return anova_one_way(z, "_z", group, alpha)


def chi2_goodness_of_fit(df: DataFrame, column: str, expected: dict, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of observed category counts against expected shares.

    ``expected`` maps category to share (shares are normalised). Values
    outside it and nulls are ignored; absent categories count 0.
    """
    spark = df.sparkSession
    total = float(sum(expected.values()))
    spine = spark.createDataFrame([(str(k), float(v) / total) for k, v in expected.items()],
                                  "_cat string, _share double")
    counts = (df.where(F.col(column).isin(*expected.keys()))
              .groupBy(F.col(column).cast("string").alias("_cat")).agg(F.count("*").alias("_o")))
    cells = F.broadcast(spine).join(counts, "_cat", "left").select(
        "_share", F.coalesce(F.col("_o"), F.lit(0)).alias("_o"))
    e = F.col("_e")
    out = cells.withColumn("_e", cells.agg(F.sum("_o")).scalar() * F.col("_share")).agg(
        F.count("*").alias("k"),
        F.sum(F.try_divide((F.col("_o") - e) * (F.col("_o") - e), e)).alias("statistic"))
    out = out.select("k", "statistic", (F.col("k") - 1).alias("df"))
    out = out.withColumn("p_value", chi2_upper(F.col("statistic"), F.col("df")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def contingency_expected(df: DataFrame, a: str, b: str) -> DataFrame:
    """Observed and expected counts of every (a, b) level pair, rows with a
    null in either dropped; absent cells are 0. Expected = row total x column
    total / N. The table has (#a levels x #b levels) rows."""
    data = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    observed = data.groupBy(a, b).agg(F.count("*").alias("observed"))
    rows = observed.groupBy(a).agg(F.sum("observed").alias("_rt"))
    cols = observed.groupBy(b).agg(F.sum("observed").alias("_ct"))
    n = observed.agg(F.sum("observed")).scalar()
    grid = rows.crossJoin(F.broadcast(cols))  # the table's cells: row levels x column levels
    return (grid.join(observed, [a, b], "left")
            .select(a, b, F.coalesce(F.col("observed"), F.lit(0)).alias("observed"),
                    (F.col("_rt") * F.col("_ct") / n).alias("expected")))


def chi2_independence(df: DataFrame, a: str, b: str, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence, with Yates' correction when df = 1."""
    cells = contingency_expected(df, a, b)
    dof = ((cells.agg(F.count_distinct(a)).scalar() - 1)
           * (cells.agg(F.count_distinct(b)).scalar() - 1))
    dev = F.abs(F.col("observed") - F.col("expected"))
    dev = F.when(F.col("_dof") == 1, F.greatest(dev - 0.5, F.lit(0.0))).otherwise(dev)
    out = cells.withColumn("_dof", dof).agg(
        F.sum(F.try_divide(dev * dev, F.col("expected"))).alias("statistic"),
        F.first("_dof").cast("long").alias("df"))
    out = out.withColumn("p_value", chi2_upper(F.col("statistic"), F.col("df")))
    return out.withColumn("reject", F.col("p_value") < alpha)


def tukey_hsd(df: DataFrame, value: str, group: str, alpha: float = 0.05) -> DataFrame:
    """All pairwise mean comparisons with Tukey's honest significant difference.

    Group summaries (k rows) are self-joined on group1 < group2; the pooled
    within-group variance and df come from the same summaries.
    """
    g = (df.where(F.col(value).isNotNull() & F.col(group).isNotNull())
         .groupBy(group).agg(F.count("*").alias("n"), F.avg(_v(value)).alias("m"),
                             F.coalesce(F.var_samp(_v(value)), F.lit(0.0)).alias("v")))
    k = g.agg(F.count("*")).scalar()
    dof = g.agg(F.sum("n") - F.count("*")).scalar()
    msw = g.agg(F.try_divide(F.sum((F.col("n") - 1) * F.col("v")), F.sum("n") - F.count("*"))).scalar()
    left = g.select(F.col(group).alias("group1"), F.col("n").alias("_n1"), F.col("m").alias("_m1"))
    right = g.select(F.col(group).alias("group2"), F.col("n").alias("_n2"), F.col("m").alias("_m2"))
    pairs = left.join(right, F.col("group1") < F.col("group2"))  # k x k group summaries
    se = F.sqrt(msw / 2 * (F.lit(1.0) / F.col("_n1") + F.lit(1.0) / F.col("_n2")))
    diff = F.col("_m2") - F.col("_m1")
    out = pairs.select("group1", "group2", diff.alias("meandiff"), se.alias("_se"),
                       F.try_divide(F.abs(diff), se).alias("_q"), k.alias("_k"), dof.alias("_df"))
    out = (out.withColumn("p_adj", studentized_range_upper(F.col("_q"), F.col("_k"), F.col("_df")))
           .withColumn("_qc", studentized_range_quantile(F.lit(1 - alpha), F.col("_k"), F.col("_df"))))
    return out.select("group1", "group2", "meandiff", "p_adj",
                      (F.col("meandiff") - F.col("_qc") * F.col("_se")).alias("lower"),
                      (F.col("meandiff") + F.col("_qc") * F.col("_se")).alias("upper"),
                      (F.col("p_adj") < alpha).alias("reject"))


# Royston's (1992, 1995) approximation for the Shapiro-Wilk test: polynomial
# coefficients in u = 1/sqrt(n) for the two largest weights, and in n or
# log(n) for the normalising transform of W.
SW_LAST_WEIGHT = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_SECOND_LAST_WEIGHT = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
SW_SMALL_GAMMA = [-2.273, 0.459]
SW_SMALL_MEAN = [0.5440, -0.39978, 0.025054, -6.714e-4]
SW_SMALL_LOGSD = [1.3822, -0.77857, 0.062767, -0.0020322]
SW_LARGE_MEAN = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_LARGE_LOGSD = [-0.4803, -0.082676, 0.0030302]


def _poly(coef: Sequence[float], x: Column) -> Column:
    out = F.lit(coef[-1])
    for c in reversed(coef[:-1]):
        out = out * x + F.lit(c)
    return out


def shapiro_wilk(df: DataFrame, value: str, by: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (3 <= n <= 5000 values per group).

    Order statistics come from a window over each group's values (callers
    sample large groups first); expected normal scores and Royston's weights
    are column expressions; W is one more aggregate.
    """
    by = list(by)
    data = df.where(F.col(value).isNotNull()).select(*by, _v(value).alias("_x"))
    w = Window.partitionBy(*by).orderBy("_x")
    ranked = data.withColumn("_i", F.row_number().over(w))
    n_per = data.groupBy(*by).agg(F.count("*").alias("_n"), F.avg("_x").alias("_mean"))
    ranked = ranked.join(n_per, by).where(F.col("_n") >= 3)
    ranked = ranked.withColumn("_m", normal_quantile((F.col("_i") - 0.375) / (F.col("_n") + 0.25)))
    sums = ranked.groupBy(*by).agg(
        F.first("_n").alias("_n"),
        F.sum(F.col("_m") * F.col("_m")).alias("_s2"),
        F.max(F.when(F.col("_i") == F.col("_n"), F.col("_m"))).alias("_mn"),
        F.max(F.when(F.col("_i") == F.col("_n") - 1, F.col("_m"))).alias("_mn1"))
    u = F.lit(1.0) / F.sqrt(F.col("_n"))
    an = F.col("_mn") / F.sqrt(F.col("_s2")) + _poly(SW_LAST_WEIGHT, u)
    an1 = F.col("_mn1") / F.sqrt(F.col("_s2")) + _poly(SW_SECOND_LAST_WEIGHT, u)
    fac_big = F.sqrt((F.col("_s2") - 2 * F.col("_mn") ** 2 - 2 * F.col("_mn1") ** 2)
                     / (1 - 2 * an ** 2 - 2 * an1 ** 2))
    fac_small = F.sqrt((F.col("_s2") - 2 * F.col("_mn") ** 2) / (1 - 2 * an ** 2))
    sums = sums.select(*by, an.alias("_an"), an1.alias("_an1"), fac_big.alias("_fb"),
                       fac_small.alias("_fs"))
    weighted = ranked.join(sums, by)
    i, n = F.col("_i"), F.col("_n")
    a = (F.when(n == 3, F.when(i == 1, -(0.5 ** 0.5)).when(i == 3, 0.5 ** 0.5).otherwise(0.0))
         .when(i == n, F.col("_an")).when(i == 1, -F.col("_an"))
         .when((n > 5) & (i == n - 1), F.col("_an1")).when((n > 5) & (i == 2), -F.col("_an1"))
         .when(n > 5, F.col("_m") / F.col("_fb"))
         .otherwise(F.col("_m") / F.col("_fs")))
    stat = weighted.groupBy(*by).agg(
        F.first("_n").alias("n"),
        F.try_divide(F.sum(a * F.col("_x")) ** 2, F.sum((F.col("_x") - F.col("_mean")) ** 2)).alias("_w"))
    wv = F.when(F.col("_w").isNotNull(), F.least(F.col("_w"), F.lit(1.0)))
    nd = F.col("n").cast("double")
    y = F.log(F.lit(1.0) - wv)
    gamma = _poly(SW_SMALL_GAMMA, nd)
    z_small = (-F.log(gamma - y) - _poly(SW_SMALL_MEAN, nd)) / F.exp(_poly(SW_SMALL_LOGSD, nd))
    ln = F.log(nd)
    z_large = (y - _poly(SW_LARGE_MEAN, ln)) / F.exp(_poly(SW_LARGE_LOGSD, ln))
    exact3 = F.greatest(F.lit(0.0), F.lit(6.0 / 3.141592653589793)
                        * (F.asin(F.sqrt(wv)) - F.asin(F.sqrt(F.lit(0.75)))))
    p = (F.when(F.col("n") == 3, exact3)
         .when(wv >= 1.0, F.lit(1.0))
         .when(F.col("n") <= 11, F.when(y >= gamma, F.lit(0.0)).otherwise(normal_sf(z_small)))
         .otherwise(normal_sf(z_large)))
    out = stat.select(*by, "n", wv.alias("statistic"), p.alias("p_value"))
    return out.withColumn("reject", F.col("p_value") < alpha)
