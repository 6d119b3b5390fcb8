"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by its own k-means
centroids. A cell of the index is a pair of centroids, so a few centroids make
many cells. A query walks the cells in order of the summed nearness of the two
centroids, by a heap, until they hold enough vectors; those are ranked exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.sources.tables import read_table

#: Vectors from which the centroids are fitted, about; all vectors are indexed.
SAMPLE_VECTORS = 20_000
CENTROIDS = 16
KMEANS_ROUNDS = 12
#: Share of the true nearest vectors that the walk must reach on the sample.
TARGET_RECALL = 0.95
#: Sample vectors that are taken as queries to measure this.
TRIAL_QUERIES = 300
#: Distinct vectors that are compared at a time; fuller cells are split.
BLOCK_VECTORS = 4096


def fit_centroids(points: np.ndarray, count: int, seed: int = 7) -> np.ndarray:
    """k-means centroids, started from points chosen far apart at random."""
    random = np.random.default_rng(seed)
    points = points.astype(np.float64)
    centroids = points[random.integers(len(points), size=1)]
    while len(centroids) < count:
        distance = np.maximum(((points[:, None] - centroids[None]) ** 2).sum(axis=2).min(axis=1), 0)
        if not distance.any():
            break
        centroids = np.vstack([centroids, points[random.choice(len(points), p=distance / distance.sum())]])
    for _ in range(KMEANS_ROUNDS):
        nearest = nearest_centroid(points, centroids)
        for k in np.unique(nearest):
            centroids[k] = points[nearest == k].mean(axis=0)
    return centroids


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * points @ centroids.T, axis=1)


def cells_for(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Walk centroid pairs from the nearest on until their cells hold ``wanted`` vectors.

    ``left`` and ``right`` are the nearness of a query's halves to the centroids.
    A pair enters the heap when the pair before it in either half has left it.
    """
    left_order, right_order = np.argsort(-left, kind="stable"), np.argsort(-right, kind="stable")
    heap, seen, cells, held = [(-(left[left_order[0]] + right[right_order[0]]), 0, 0)], {(0, 0)}, [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(left_order[i] * len(right) + right_order[j])
        if sizes[cell]:
            cells.append(cell)
            held += int(sizes[cell])
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (-(left[left_order[a]] + right[right_order[b]]), a, b))
    return cells


def share_to_search(sample: np.ndarray, left: np.ndarray, right: np.ndarray, neighbours: int, recall: float) -> float:
    """The share of all vectors a query must see to find ``recall`` of its nearest.

    Brute force gives the nearest sample vectors of some trial queries; the walk
    gives how much of the sample lies in the cells up to each one's own.
    """
    half = left.shape[1]
    cell = nearest_centroid(sample[:, :half], left) * len(right) + nearest_centroid(sample[:, half:], right)
    sizes = np.bincount(cell, minlength=len(left) * len(right))
    needed: list[np.ndarray] = []
    for i in range(0, len(sample), max(1, len(sample) // TRIAL_QUERIES)):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        nearest = np.argsort(-scores, kind="stable")[: min(neighbours, len(sample) - 1)]
        cells = cells_for(left @ sample[i, :half], right @ sample[i, half:], sizes, len(sample))
        held = np.zeros(len(sizes))
        held[cells] = np.cumsum(sizes[cells]) / len(sample)
        needed.append(held[cell[nearest]])
    reached = np.concatenate(needed)
    return float(np.quantile(reached, recall)) if len(reached) else 1.0


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1).astype(np.float64)


def _assign(left: np.ndarray, right: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = left.shape[1]
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch.column("vector"))
                cell = nearest_centroid(points[:, :half], left) * len(right) + nearest_centroid(points[:, half:], right)
                yield batch.append_column("cell", pa.array(cell.astype(np.int32)))

    return assign


def _visit(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int):
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = left.shape[1]
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch.column("vector"))
            cells = [cells_for(a, b, sizes, wanted) for a, b in zip(points[:, :half] @ left.T, points[:, half:] @ right.T, strict=True)]
            yield batch.append_column("cells", pa.array(cells, pa.list_(pa.int32())))

    return visit


def _rank(neighbours: int):
    """Rank a block of vectors for the queries that visit it; each keeps its nearest."""
    def rank(queries: pa.Table, entries: pa.Table) -> pa.Table:
        out: list[list] = [[], [], []]
        if queries.num_rows and entries.num_rows:
            points, ids = _matrix(entries.column("vector")), entries.column("vec_ids").to_pylist()
            counts = np.array([len(i) for i in ids])
            owner, flat = np.repeat(np.arange(len(ids)), counts), np.concatenate([np.array(i) for i in ids])
            for first in range(0, queries.num_rows, 256):
                part = queries.slice(first, 256)
                # Summed in one fixed order, so that equal vectors score alike in every block.
                scores = np.einsum("qd,nd->qn", _matrix(part.column("vector")), points, optimize=False)
                for query, row in zip(part.column("query_id").to_pylist(), scores, strict=True):
                    keep = np.arange(len(row))
                    if len(row) > neighbours + 1:
                        keep = np.flatnonzero(row >= np.partition(row, -neighbours - 1)[-neighbours - 1])
                    found = np.flatnonzero(np.isin(owner, keep) & (flat != query))
                    best = found[np.lexsort([flat[found], -row[owner[found]]])[:neighbours]]
                    out[0].extend([query] * len(best))
                    out[1].extend(flat[best].tolist())
                    out[2].extend(row[owner[best]].tolist())
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    return rank


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20,
                    recall: float = TARGET_RECALL) -> DataFrame:
    """The vectors with the largest inner product for every query vector.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers);
    ``is_query`` marks the rows that are queries. Every other row is a candidate.
    Vectors that are null, zero, of another length than most, or hold a null or
    non-finite number take no part, nor do rows without an id; of rows with equal
    id and vector one counts. Returns ``query_id, rank`` (from 1), ``vec_id`` and
    ``score``, ties to the smaller id.

    Centroids are fitted on about :data:`SAMPLE_VECTORS` rows, which also tell how
    many vectors a query must see to find a share ``recall`` of its nearest; all
    rows are indexed. Equal vectors are one entry with its smallest ids, which is all that
    a list of nearest can show.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), is_query.alias("is_query")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == lengths["length"])
    total = lengths["count"]

    chosen = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE_VECTORS / total))
    sample = np.array([row["vector"] for row in usable.where(chosen).select("vector").collect()]
                      or [usable.first()["vector"]])
    half = max(1, lengths["length"] // 2)
    if lengths["length"] == 1:
        sample = np.hstack([sample, np.zeros_like(sample)])
        usable = usable.withColumn("vector", F.concat("vector", F.array(F.lit(0.0))))
    left, right = fit_centroids(sample[:, :half], CENTROIDS), fit_centroids(sample[:, half:], CENTROIDS)

    share = share_to_search(sample, left, right, neighbours, recall)

    # Equal vectors differ only by id: each part of them keeps its smallest, then all parts together.
    least = Window.partitionBy("vector", "part").orderBy("vec_id")
    listed = (usable.select("vec_id", "vector").distinct().withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
              .withColumn("number", F.row_number().over(least)).where(F.col("number") <= neighbours + 1)
              .groupBy("vector").agg(F.slice(F.array_sort(F.collect_list("vec_id")), 1, neighbours + 1).alias("vec_ids")))
    entries = stored(listed.mapInArrow(_assign(left, right), "vector array<double>, vec_ids array<long>, cell int"), "entries")
    sizes = np.zeros(len(left) * len(right), dtype=np.int64)
    for row in entries.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK_VECTORS))
    block_counts = F.array(*[F.lit(int(b)) for b in blocks])
    placed = entries.withColumn("block", F.pmod(F.xxhash64("vec_ids"), F.element_at(block_counts, F.col("cell") + 1)).cast("int"))

    wanted = max(50 * neighbours, int(np.ceil(share * sizes.sum())))
    queries = usable.where("is_query").select(F.col("vec_id").alias("query_id"), "vector").distinct()
    visits = (queries.mapInArrow(_visit(left, right, sizes, wanted), "query_id long, vector array<double>, cells array<int>")
              .select("query_id", "vector", F.explode("cells").alias("cell"))
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.element_at(block_counts, F.col("cell") + 1) - 1))))
    ranked = visits.groupBy("cell", "block").cogroup(placed.groupBy("cell", "block")).applyInArrow(
        _rank(neighbours), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return ranked.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
