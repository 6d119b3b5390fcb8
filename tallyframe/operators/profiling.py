"""Profiles and chart data: column profiles, numeric summaries, histograms,
correlations, kernel density grids and category shares.

Every profile is one pass of aggregates over the table (several columns in a
single ``agg``) followed by a reshape of the one-row result, so a table is
scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.ranking import running_total


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null.

    Null when fewer than two such rows or either side is constant (Spark's
    ``corr`` would divide by zero there).
    """
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    sxy = F.regr_sxy(y, x)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Integer and floating columns, in schema order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                                       T.FloatType, T.DoubleType))
            and f.name not in exclude]


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column in schema order: name, 1-based position, simple type
    name, non-null count and row count, from a single aggregate pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(i + 1).alias("position"),
                              F.lit(f.dataType.simpleString()).alias("type"),
                              F.col(f"_c{i}").alias("non_null"), F.col("_rows").alias("rows"))
                     for i, f in enumerate(fields)])
    return counts.select(F.inline(rows))


def exact_quantiles(df: DataFrame, column: str, qs: Sequence[float]) -> DataFrame:
    """One row: the exact quantiles of non-null ``column`` (linear
    interpolation at position (n - 1) * q), named ``q0``, ``q1``, ...; nulls
    without values."""
    whole = exact_group_quantiles(df.select(F.lit(1).alias("_all"), column), column, ["_all"], qs)
    return whole.groupBy().agg(*[F.max(f"q{i}").alias(f"q{i}") for i in range(len(qs))])


def exact_group_quantiles(df: DataFrame, value: str, by: Sequence[str], qs: Sequence[float]) -> DataFrame:
    """Per group, the exact quantiles of non-null ``value`` (linear
    interpolation at position (n - 1) * q), named ``q0``, ``q1``, ...

    Rows are first counted per (group, value), with partial counts before the
    shuffle, so a value that many rows hold is one row from there on. Running
    totals of the counts over range partitions then tell which value lies at a
    position; a very large group is spread over many partitions.
    """
    by = list(by)
    counts = (df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_x"))
              .agg(F.count("*").alias("_count")))
    order = [*[F.col(c).asc_nulls_first() for c in by], F.col("_x").asc()]
    placed = running_total(counts, order, "_count", "_upto").withColumn("_before", F.col("_upto") - F.col("_count"))
    sizes = placed.groupBy(*[F.col(c).alias(f"_of_{c}") for c in by]).agg(
        F.sum("_count").alias("_n"), F.min("_before").alias("_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in by]
    placed = placed.join(sizes, same)

    def value_at(position: Column) -> Column:
        place = F.col("_start") + position
        return F.max(F.when((F.col("_before") <= place) & (place < F.col("_upto")), F.col("_x")))

    def quantile(i: int) -> Column:
        low, high, part = F.col(f"_low{i}"), F.col(f"_high{i}"), F.col(f"_part{i}")
        return F.when(part == 0, low).otherwise(low + part * (high - low)).alias(f"q{i}")

    found = []
    for i, q in enumerate(qs):
        position = (F.col("_n") - 1) * F.lit(float(q))
        below = F.floor(position)
        found += [value_at(below).alias(f"_low{i}"), value_at(below + 1).alias(f"_high{i}"),
                  F.max(position - below).alias(f"_part{i}")]
    return placed.groupBy(*by).agg(*found).select(*by, *[quantile(i) for i in range(len(qs))])


def numeric_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample sd, min, exact quartiles (linear interpolation) and
    max of every numeric column, one row per column in schema order.

    The columns are unpivoted to (column, value) rows, so one grouped
    aggregate gives every column's moments and one distributed sort of the
    distinct (column, value) pairs gives every column's exact quartiles.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    order = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("_x")) for c in cols]))
        .alias("_cell")).select("_cell.*")
    moments = long.groupBy("column").agg(
        F.count("_x").alias("count"), F.avg("_x").alias("mean"), F.stddev_samp("_x").alias("sd"),
        F.min("_x").alias("min"), F.max("_x").alias("max"))
    quartiles = exact_group_quantiles(long, "_x", ["column"], [0.25, 0.5, 0.75]).toDF(
        "column", "q25", "median", "q75")
    # The column list is as long as the schema: broadcast it.
    return (F.broadcast(order).join(moments, "column", "left").join(quartiles, "column", "left")
            .orderBy("_pos")
            .select("column", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean", "sd", "min",
                    "q25", "median", "q75", "max"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair of ``columns`` (diagonal included),
    each pair over its own complete rows; one aggregate pass for all pairs."""
    cols = list(columns)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    one = df.agg(*[pearson(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double"))
                   .alias(f"_r{i}_{j}") for i, j in pairs])
    structs = []
    for i, j in pairs:
        structs.append(F.struct(F.lit(cols[i]).alias("a"), F.lit(cols[j]).alias("b"),
                                F.col(f"_r{i}_{j}").alias("r")))
        if i != j:
            structs.append(F.struct(F.lit(cols[j]).alias("a"), F.lit(cols[i]).alias("b"),
                                    F.col(f"_r{i}_{j}").alias("r")))
    return one.select(F.inline(F.array(*structs)))


def histogram(df: DataFrame, value: str, by: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``value`` per group over the group's own range.

    Bin i holds lo_i <= v < hi_i with lo_i = min + (i-1)w and hi_i = min + iw;
    the last bin also takes the maximum. A constant group spans v +/- 0.5.
    Each value's bin is computed arithmetically (no range join) and nudged by
    one when rounding puts it beside the edge it belongs to; empty bins come
    from a per-group spine of ``bins`` rows.
    """
    by = list(by)
    data = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    rng = data.groupBy(*by).agg(F.min("_v").alias("_min"), F.max("_v").alias("_max"))
    rng = rng.select(
        *by,
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    rng = rng.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))

    def edge(i: Column) -> Column:
        return F.col("_lo") + i * F.col("_w")

    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")) + 1, F.lit(1)),
                    F.lit(bins)).cast("int")
    placed = data.join(rng, by).withColumn("_g", guess)
    placed = placed.withColumn(
        "bin",
        F.when((F.col("_v") < edge(F.col("_g") - 1)) & (F.col("_g") > 1), F.col("_g") - 1)
        .when((F.col("_v") >= edge(F.col("_g"))) & (F.col("_g") < bins), F.col("_g") + 1)
        .otherwise(F.col("_g")))
    counts = placed.groupBy(*by, "bin").agg(F.count("*").alias("_n"), F.avg("_v").alias("mean"))
    spine = rng.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counts, by + ["bin"], "left")
            .select(*by, "bin", edge(F.col("bin") - 1).alias("lo"), edge(F.col("bin")).alias("hi"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("count"), "mean"))


def density_grid(df: DataFrame, x: str, y: str, grid: int = 50) -> DataFrame:
    """Bivariate Gaussian kernel density on a ``grid`` x ``grid`` lattice
    spanning [min, max] of each axis.

    The kernel covariance is the sample covariance times n^(-1/3) (Scott's
    rule). Equal points are counted first, so the work is distinct points x
    grid points. Each task adds up the kernels of its own points on the whole
    lattice with NumPy and emits one partial sum per grid point, and a grouped
    sum combines the partitions. Null densities when the covariance is singular.
    """
    import numpy as np
    import pandas as pd

    pts = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    moments = pts.agg(F.count("*").alias("_n"), F.min("_x").alias("_x0"), F.max("_x").alias("_x1"),
                      F.min("_y").alias("_y0"), F.max("_y").alias("_y1"),
                      F.var_samp("_x").alias("_vx"), F.var_samp("_y").alias("_vy"),
                      F.covar_samp("_x", "_y").alias("_cxy"))
    # The moments are one struct-valued scalar subquery, evaluated once and
    # attached to every row, so each task can place the lattice.
    m = moments.select(F.struct(*moments.columns)).scalar()
    names = moments.columns
    distinct = pts.groupBy("_x", "_y").agg(F.count("*").alias("_weight"))
    withm = distinct.select("_x", "_y", "_weight", *[m[c].alias(c) for c in names])
    g = int(grid)

    def partial_sums(batches):
        acc = None
        meta = None
        for pdf in batches:
            if pdf.empty:
                continue
            if meta is None:
                meta = pdf.iloc[0]
                n = float(meta["_n"])
                scale = n ** (-1.0 / 3.0)
                h = np.array([[meta["_vx"], meta["_cxy"]], [meta["_cxy"], meta["_vy"]]], dtype=float) * scale
                det = float(np.linalg.det(h)) if np.all(np.isfinite(h)) else 0.0
                gx = np.linspace(meta["_x0"], meta["_x1"], g)
                gy = np.linspace(meta["_y0"], meta["_y1"], g)
                px, py = np.meshgrid(gx, gy, indexing="ij")
                px, py = px.ravel(), py.ravel()
                acc = np.zeros(px.size)
                if det > 0:
                    inv = np.linalg.inv(h)
            if det <= 0:
                continue
            xs = pdf["_x"].to_numpy()
            ys = pdf["_y"].to_numpy()
            weights = pdf["_weight"].to_numpy(dtype=float)
            for start in range(0, xs.size, 256):
                dx = px[:, None] - xs[None, start:start + 256]
                dy = py[:, None] - ys[None, start:start + 256]
                q = inv[0, 0] * dx * dx + 2 * inv[0, 1] * dx * dy + inv[1, 1] * dy * dy
                acc += np.exp(-0.5 * q) @ weights[start:start + 256]
        if meta is None:
            return
        idx = np.arange(g * g)
        yield pd.DataFrame({"i": idx // g, "j": idx % g, "s": acc,
                            "ok": np.full(idx.size, det > 0)})

    parts = withm.mapInPandas(partial_sums, "i int, j int, s double, ok boolean")
    sums = parts.groupBy("i", "j").agg(F.sum("s").alias("_s"), F.bool_and("ok").alias("_ok"))
    h_det = (F.col("_vx") * F.col("_vy") - F.col("_cxy") * F.col("_cxy")) * F.pow(F.col("_n"), F.lit(-2.0 / 3.0))
    step_x = (F.col("_x1") - F.col("_x0")) / F.lit(g - 1)
    step_y = (F.col("_y1") - F.col("_y0")) / F.lit(g - 1)
    norm = F.lit(1.0) / (F.lit(2 * np.pi) * F.sqrt(h_det) * F.col("_n"))
    return (sums.select("*", *[m[c].alias(c) for c in names])
            .select(F.when(F.col("i") == g - 1, F.col("_x1")).otherwise(F.col("_x0") + F.col("i") * step_x)
                    .alias("x"),
                    F.when(F.col("j") == g - 1, F.col("_y1")).otherwise(F.col("_y0") + F.col("j") * step_y)
                    .alias("y"),
                    F.when(F.col("_ok") & (h_det > 0), F.col("_s") * norm).alias("density")))
