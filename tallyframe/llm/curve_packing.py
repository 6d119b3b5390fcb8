"""Packing of similar documents into training sequences along a Hilbert curve.

A document's token counts, hashed to signs, are projected to a few dimensions.
The Hilbert index of that point orders the documents so that neighbours on the
curve have similar words; they are laid end to end and cut every 4,096 tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.llm.text_arrays import mix
from tallyframe.llm.token_ids import default_tokenizer, document_tokenizer
from tallyframe.sources.tables import read_table

SEQUENCE_TOKENS = 4096
DIMENSIONS = 4
BITS = 12


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions along a Hilbert curve of integer points (one row each) below 2**bits.

    The coordinates are walked from the highest bit down; every step undoes the
    rotation and reflection of the curve's cells, then the Gray code is summed.
    """
    x = points.T.astype(np.int64).copy()
    dimensions = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(dimensions):
            high = (x[d] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(high, low, swap)
            x[d] ^= swap
    for d in range(1, dimensions):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= turn
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dimensions):
            index = index << 1 | (x[d] >> bit & 1)
    return index


def _signs(ids: np.ndarray) -> np.ndarray:
    """A pseudo-random sign per token id and dimension."""
    hashed = mix(ids.astype(np.uint64) + np.uint64(1))
    return np.stack([(hashed >> np.uint64(d) & np.uint64(1)).astype(np.float32) * 2 - 1 for d in range(DIMENSIONS)])


def curve_keys(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The Hilbert key of every document; document i has the ids from starts[i] to starts[i + 1]."""
    table = _signs(np.arange(int(ids.max()) + 1))
    means = np.stack([np.add.reduceat(row[ids], starts[:-1]) for row in table], axis=1) / np.diff(starts)[:, None]
    cells = np.clip((means + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)
    return hilbert_index(cells, BITS)


def _tokenize(tokenizer_file: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = document_tokenizer(tokenizer_file)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids, starts = tokenizer.encode(part.column("text"))
                data = ids.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(starts)), pa.array(curve_keys(ids, starts)),
                     pa.array([data[4 * a : 4 * b] for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary())],
                    ["doc_id", "doc_tokens", "curve_key", "ids"])

    return tokenize


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut every document where a sequence ends."""
    for batch in batches:
        rows: dict[str, list] = {name: [] for name in ("row", "start", "length", "piece_ids", "sequence_id", "offset")}
        places = batch.column("place").to_pylist()
        for i, (place, ids) in enumerate(zip(places, batch.column("ids"), strict=True)):
            ids = ids.as_py()
            start = 0
            while start < len(ids) // 4:
                sequence, offset = divmod(place + start, SEQUENCE_TOKENS)
                length = min(SEQUENCE_TOKENS - offset, len(ids) // 4 - start)
                for name, value in zip(rows, (i, start, length, ids[4 * start : 4 * (start + length)], sequence, offset), strict=True):
                    rows[name].append(value)
                start += length
        taken = pa.array(rows["row"], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(taken), pa.array(rows["start"], pa.int64()), pa.array(rows["length"], pa.int64()),
             pa.array(rows["piece_ids"], pa.binary()), batch.column("doc_tokens").take(taken),
             pa.array(rows["sequence_id"], pa.int64()), pa.array(rows["offset"], pa.int64())],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def _places(lengths: DataFrame) -> DataFrame:
    """First token position of every document when all are laid end to end in curve order.

    Documents are range-partitioned by key with the row number as tie-breaker, so
    equal documents spread over partitions. Positions inside a partition are
    running sums; one total per partition gives where the partition starts.
    """
    order = ["curve_key", "row"]

    def running(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            tokens = batch.column("doc_tokens").to_numpy()
            ends = total + np.cumsum(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(ends - tokens), pa.array(ends)], ["row", "inside", "end"])
            total = int(ends[-1]) if len(ends) else total

    summed = stored(
        lengths.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(running, "row long, inside long, end long").withColumn("part", F.spark_partition_id()), "places")
    totals = summed.groupBy("part").agg(F.max("end").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    return summed.join(starts, "part").select("row", (F.col("first") + F.col("inside")).alias("place"))


def pack_along_curve(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, similar ones together.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    text is encoded whole, without special tokens, and followed by the end id; a
    null or empty text is the end id alone. Documents are cut only where a
    sequence ends, and only the last sequence can be short.

    Returns one row per piece: ``doc_id, start`` (ids of its document before it),
    ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens, sequence_id,
    offset``. Repeated rows are packed each by itself.
    """
    tokens = stored(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_tokenize(tokenizer_file), "doc_id long, doc_tokens long, curve_key long, ids binary")
        .withColumn("row", F.monotonically_increasing_id()), "tokens")
    placed = tokens.select("row", "doc_id", "doc_tokens", "ids").join(
        _places(tokens.select("row", "curve_key", "doc_tokens")), "row")
    return placed.mapInArrow(
        _cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of packed pieces by their CRC-32."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack_along_curve(read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())
    return with_checksums(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
