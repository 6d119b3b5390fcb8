"""Token-id matrices packed by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text_arrays import text_runs
from tallyframe.llm.token_ids import default_tokenizer, document_tokenizer
from tallyframe.sources.tables import read_table

SEQUENCE_TOKENS = 4096
PADDING_ID = 0
#: A group that is packed together ends with this many documents or tokens; more leave less padding and take more memory.
GROUP_DOCUMENTS = 4000
GROUP_TOKENS = 6_000_000


class CapacityTree:
    """Open sequences by free room, with a segment tree over the possible rooms.

    A leaf counts the sequences with exactly that much room, an inner node those
    below it, so the tightest sequence that fits is found in log(capacity) steps.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.sequences: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.sequences[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.counts[node]:
            while node & 1:  # a right child: what follows it lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.counts[node]:
                node += 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.sequences[room].pop()


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Put items, longest first, each into the fullest sequence that still has room."""
    tree, packed = CapacityTree(capacity), []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        found = tree.take(length)
        if found is None:
            found = capacity, len(packed)
            packed.append([])
        room, sequence = found
        packed[sequence].append(item)
        if room > length:
            tree.add(room - length, sequence)
    return packed


def _pack(tokenizer_file: str, capacity: int):
    def rows_of(doc_ids: list, encoded: list[np.ndarray]) -> pa.RecordBatch:
        pieces = [(doc, start, ids[start : start + capacity]) for doc, ids in zip(doc_ids, encoded, strict=True)
                  for start in range(0, len(ids), capacity)]
        packed = best_fit_decreasing(np.array([len(p[2]) for p in pieces]), capacity)
        matrix = np.full((len(packed), capacity), PADDING_ID, dtype="<u4")
        positions = np.zeros((len(packed), capacity), dtype="<u4")
        bounds = []
        for row, items in enumerate(packed):
            ends = np.cumsum([0] + [len(pieces[i][2]) for i in items])
            bounds.append(ends.tolist())
            matrix[row, : ends[-1]] = np.concatenate([pieces[i][2] for i in items])
            positions[row] = np.arange(capacity) - np.repeat([*ends], [*np.diff(ends), capacity - ends[-1]])
        return pa.RecordBatch.from_arrays(
            [pa.array([[pieces[i][0] for i in items] for items in packed], pa.list_(pa.int64())),
             pa.array([[pieces[i][1] for i in items] for items in packed], pa.list_(pa.int64())),
             pa.array(bounds, pa.list_(pa.int32())),
             pa.array([row.tobytes() for row in matrix], pa.binary()),
             pa.array([row.tobytes() for row in positions], pa.binary())],
            ["doc_ids", "starts", "cumulative_lengths", "ids", "positions"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = document_tokenizer(tokenizer_file)
        docs: list = []
        encoded: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for run in text_runs(batch.column("text"), 1 << 22):
                part = batch.slice(run.first, len(run))
                ids, starts = tokenizer.encode(part.column("text"))
                docs.extend(part.column("doc_id").to_pylist())
                encoded.extend(np.split(ids, starts[1:-1]))
                held += len(ids)
                if len(docs) >= GROUP_DOCUMENTS or held >= GROUP_TOKENS:
                    yield rows_of(docs, encoded)
                    docs, encoded, held = [], [], 0
        if docs:
            yield rows_of(docs, encoded)

    return pack


def pack_sequences(documents: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack the token ids of all documents into rows of ``capacity`` ids.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its ids and the end id (the end id alone for a null or empty
    text). Documents longer than a row are cut into full rows and a rest; no id
    is lost. Documents that a task reads together are packed together, so
    nothing is shuffled and a lost task repeats only its own rows.

    Returns per row: ``sequence_id, doc_ids`` and ``starts`` (each piece's
    document and place in it), ``cumulative_lengths`` (piece ends, from 0),
    ``ids`` and ``positions`` (little-endian unsigned 32-bit; positions restart
    at every piece, and in the padding at the end).
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    packed = texts.mapInArrow(
        _pack(tokenizer_file, capacity),
        "doc_ids array<long>, starts array<long>, cumulative_lengths array<int>, ids binary, positions binary")
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as packed rows of 4,096 token ids."""
    return pack_sequences(read_table(spark, data_dir, "documents"), tokenizer_file or default_tokenizer())
