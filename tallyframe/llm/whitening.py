"""Whitening of embeddings from exact integer cross-products.

Vectors are scaled to whole numbers. The bits of each dimension are packed across
rows, 64 rows to a machine word, so one AND and a bit count give the number of
rows in which two bits are both set. Weighted by the bits' values these counts add
up to exact cross-products, which are centred as integers. Only then are they
turned into floating-point numbers for the eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
#: Rows whose bits are packed at once.
BLOCK_ROWS = 8192
#: Bit weights are added up in parts of this many bits, so that a block's sums fit 64 bits.
PART_BITS = 32


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    low = high = None
    for batch in batches:
        if batch.num_rows:
            rows = _matrix(batch.column("x"))
            low = rows.min(axis=0) if low is None else np.minimum(low, rows.min(axis=0))
            high = rows.max(axis=0) if high is None else np.maximum(high, rows.max(axis=0))
    if low is not None:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(low))), pa.array(low), pa.array(high)], ["i", "low", "high"])


def _cross_products(low: np.ndarray, bits: np.ndarray):
    """Sums over rows of all products of two shifted dimensions, the last one being always 1."""
    owner = np.repeat(np.arange(len(bits)), bits)
    weight = np.concatenate([np.arange(b) for b in bits])
    size, parts = len(bits), 2 * int(bits.max()) // PART_BITS + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = _matrix(batch.column("x")) if batch.num_rows else np.zeros((0, size - 1), dtype=np.int64)
            for start in range(0, len(every), BLOCK_ROWS):
                rows = every[start : start + BLOCK_ROWS]
                # Differences wrap to the right unsigned number even where a signed one would overflow.
                shifted = np.ones((size, len(rows)), dtype=np.uint64)
                shifted[:-1] = (rows.view(np.uint64) - low.view(np.uint64)).T
                set_bits = ((shifted[owner] >> weight[:, None].astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
                packed = np.packbits(np.pad(set_bits, ((0, 0), (0, -len(rows) % 64))), axis=1).view(np.uint64)
                sums = np.zeros((size, size, parts), dtype=np.int64)
                for plane in range(len(owner)):
                    both = np.bitwise_count(packed[plane:] & packed[plane]).sum(axis=1, dtype=np.int64)
                    shift = weight[plane:] + weight[plane]
                    # Every pair of planes is met once; two planes of one dimension count in both orders.
                    twice = (owner[plane:] == owner[plane]) & (np.arange(len(both)) > 0)
                    np.add.at(sums[owner[plane]], (owner[plane:], shift // PART_BITS), both << (shift % PART_BITS + twice))
                i, j, part = np.nonzero(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(i), pa.array(j), pa.array(part), pa.array(sums[i, j, part])], ["i", "j", "part", "n"])

    return add


@dataclass
class Whitening:
    """What the fit found: number of distinct vectors, their sums, and the components."""

    n: int
    sums: list[int]
    #: One column per component, unit length, by falling eigenvalue.
    directions: np.ndarray
    #: Variance along each component; 0 where there is none but rounding.
    eigenvalues: np.ndarray
    #: Each component's share of the total variance.
    explained: np.ndarray
    #: Largest difference of the whitened vectors' covariance from the identity.
    identity_error: float = 0.0


def _fit(distinct: DataFrame, components: int) -> Whitening | None:
    spans = distinct.mapInArrow(_ranges, "i long, low long, high long").groupBy("i").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).orderBy("i").collect()
    if not spans:
        return None
    low = np.array([row["low"] for row in spans], dtype=np.int64)
    bits = np.array([max(1, (row["high"] - row["low"]).bit_length()) for row in spans] + [1])
    size = len(spans)
    product = [[0] * (size + 1) for _ in range(size + 1)]
    for row in distinct.mapInArrow(_cross_products(low, bits), "i long, j long, part long, n long").groupBy("i", "j", "part").agg(
            F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect():
        product[row["i"]][row["j"]] += int(row["n"]) << (PART_BITS * row["part"])
    n = product[size][size]
    shifted_sums = [product[i][size] for i in range(size)]
    covariance = np.zeros((size, size))
    for i in range(size):
        for j in range(i, size):
            centred = n * product[i][j] - shifted_sums[i] * shifted_sums[j]
            covariance[i, j] = covariance[j, i] = float(Fraction(centred, n * n))
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    total = float(np.trace(covariance))
    kept = np.where(values > size * np.finfo(float).eps * max(values[0], 0), values, 0)[:components]
    return Whitening(n, [s + n * int(x) for s, x in zip(shifted_sums, low, strict=True)], vectors[:, :components], kept,
                     kept / total if total > 0 else np.zeros(len(kept)))


def _centred(rows: np.ndarray, model: Whitening) -> np.ndarray:
    """n * x - S, exact: in 64 bits where all fit, else as Python integers."""
    largest = max(abs(int(rows.min())), abs(int(rows.max()))) * model.n + max(map(abs, model.sums))
    kind = np.int64 if largest * largest * len(model.sums) < 1 << 63 else object
    return rows.astype(kind) * model.n - np.array(model.sums, dtype=kind)


def _projected(centred: np.ndarray, model: Whitening) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return (centred / model.n).astype(float) @ model.directions / np.sqrt(model.eigenvalues)


def _apply(model: Whitening):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = _centred(_matrix(batch.column("x")), model)
            deviation = [v if v < 1 << 63 else None for v in (centred * centred).sum(axis=1).tolist()]
            values = [[float(v) if e else None for v, e in zip(row, model.eigenvalues, strict=True)]
                      for row in _projected(centred, model)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, pa.int64()), pa.array(values, pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"])

    return whiten


def _second_moments(model: Whitening):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        live = np.flatnonzero(model.eigenvalues)
        total = np.zeros((len(live) + 1, len(live) + 1))
        for batch in batches:
            if batch.num_rows:
                values = _projected(_centred(_matrix(batch.column("x")), model), model)[:, live]
                values = np.hstack([values, np.ones((len(values), 1))])
                total += values.T @ values
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "v"])

    return add


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    live = int(np.count_nonzero(model.eigenvalues))
    if not live:
        return 0.0
    moments = np.zeros((live + 1, live + 1))
    for row in distinct.mapInArrow(_second_moments(model), "i long, j long, v double").groupBy("i", "j").agg(
            F.sum("v").alias("v")).collect():
        moments[row["i"], row["j"]] = row["v"] / model.n
    mean = moments[:live, live]
    return float(np.abs(moments[:live, :live] - np.outer(mean, mean) - np.eye(live)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> tuple[DataFrame, Whitening | None]:
    """Project vectors on their main components, each scaled to variance 1.

    ``vectors`` needs ``vec_id`` and ``embedding`` (an array of numbers); other
    columns are ignored. Entries are multiplied by ``scale`` and rounded down to
    whole numbers, which must fit 64 bits. Left out are rows whose vector is null,
    empty, or holds a null or non-finite entry, and those whose length is not the
    most frequent one (ties: the longest). Repeated vectors count once in the fit,
    so a vector that many rows share does not pull the components.

    Returns a table with one row per remaining row and the fit (None without rows):
    ``vec_id, deviation`` (exact sum of the squares of n * x - S, with S the sums
    of the n distinct vectors; null beyond 64 bits) and ``whitened``, one value
    per component, null where a component has no variance.
    """
    entry_is_usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c.cast("double"))
                               & (F.abs(c.cast("double")) < float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & entry_is_usable)
    points = stored(usable.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("x")), "vectors")
    usual = points.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    points = points.where(F.size("x") == (usual["length"] if usual else 0))
    distinct = stored(points.select("x").distinct(), "distinct-vectors")
    model = _fit(distinct, components)
    schema = "vec_id long, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    model.identity_error = _identity_error(distinct, model)
    return points.mapInArrow(_apply(model), schema), model


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of all embeddings, one row each."""
    rows, model = whiten(read_table(spark, data_dir, "embeddings"))
    explained = [float(x) for x in model.explained] if model else [0.0]
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(F.array(*[F.lit(x) for x in explained]), F.col("at")).alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"))
