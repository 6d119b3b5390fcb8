"""Benchmark passages in documents, found by winnowing.

Both sides are cut into runs of :data:`GRAM` words. Of every :data:`WINDOW`
consecutive words only the run with the least hash is kept as a fingerprint. The
choice depends on those words alone, so wherever a document holds a window of an
item, both sides keep the same fingerprint there: every shared window is found.
Fingerprints are joined, and each hit is extended word by word to both sides.
Items shorter than a window are looked up whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.bitmaps import bitmap_of, may_hold
from tallyframe.llm.license_scan import SEPARATORS
from tallyframe.llm.storage import stored
from tallyframe.llm.text_arrays import mix, text_runs
from tallyframe.sources.tables import read_table

WINDOW = 10
GRAM = 5
#: Words around a fingerprint that a window which holds it can reach: some before it, itself, some after.
BEFORE = WINDOW - GRAM
SLOTS = BEFORE + WINDOW

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_MARK = pa.struct([("fingerprint", pa.int64()), ("length", pa.int32()), ("word", pa.int64()), ("around", pa.binary())])
_MARK_SQL = "array<struct<fingerprint: bigint, length: int, word: bigint, around: binary>>"


def _run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` consecutive words."""
    count = max(0, len(words) - length + 1)
    joined = np.full(count, length, dtype=np.uint64)
    for k in range(length):
        joined = joined * _FACTOR + words[k : k + count]
    return mix(joined)


def _winnowed(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the fingerprints; ``ends`` is the end of each word's text."""
    grams = _run_hashes(words, GRAM)
    first = np.flatnonzero(np.arange(len(words)) + WINDOW <= ends)
    if not len(first):
        return first, np.zeros(0, dtype=np.uint64)
    best, least = first, grams[first]
    for shift in range(1, BEFORE + 1):
        other = grams[first + shift]
        best, least = np.where(other <= least, first + shift, best), np.minimum(other, least)
    best = np.unique(best)
    return best, grams[best]


def _marks(short_lengths: list[int] | None, wanted: np.ndarray | None):
    """Fingerprints of texts, with the words around them.

    For items ``short_lengths`` is None: an item shorter than a window gets one mark
    for all its words. For documents it lists the lengths to look up, and only
    marks that the bitmap ``wanted`` may hold are returned.
    """
    is_item = short_lengths is None

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, marks = [], []
            for run in text_runs(batch.column("text")):
                found = run.words(SEPARATORS)
                words, offsets = found.hashes(), found.text_offsets
                counts = np.diff(offsets)
                n_words.extend(counts.tolist())
                starts, ends = np.repeat(offsets[:-1], counts), np.repeat(offsets[1:], counts)
                at, fingerprints = _winnowed(words, ends)
                parts = [(at, fingerprints, np.full(len(at), WINDOW))]
                for length in range(1, WINDOW) if is_item else short_lengths:
                    runs = _run_hashes(words, length)
                    first = np.arange(len(runs))
                    fits = first + length == ends[first] if is_item else first + length <= ends[first]
                    if is_item:
                        fits &= first == starts[first]
                    parts.append((first[fits], runs[fits], np.full(np.count_nonzero(fits), length)))
                at, fingerprints, lengths = (np.concatenate(column) for column in zip(*parts, strict=True))
                if wanted is not None:
                    maybe = may_hold(wanted, fingerprints)
                    at, fingerprints, lengths = at[maybe], fingerprints[maybe], lengths[maybe]
                text = np.searchsorted(offsets, at, side="right") - 1
                order = np.argsort(text, kind="stable")
                at, fingerprints, lengths, text = at[order], fingerprints[order], lengths[order], text[order]
                # A short run stands alone in its slots; a fingerprint has its neighbours in the same text.
                place = at[:, None] + np.arange(SLOTS) - np.where(lengths == WINDOW, BEFORE, 0)[:, None]
                low = np.where(lengths == WINDOW, offsets[text], at)[:, None]
                high = np.where(lengths == WINDOW, offsets[text + 1], at + lengths)[:, None]
                # A slot without a word differs between items and documents, so it never matches.
                around = np.full(place.shape, 1 if is_item else 2, dtype=np.uint64)
                inside = (place >= low) & (place < high)
                around[inside] = words[place[inside]]
                rows = pa.StructArray.from_arrays(
                    [pa.array(fingerprints.view(np.int64)), pa.array(lengths.astype(np.int32)), pa.array(at - offsets[text]),
                     pa.array([row.tobytes() for row in around], pa.binary())], fields=list(_MARK))
                marks.append(pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(len(run) + 1)).astype(np.int32)), rows))
            listed = pa.concat_arrays(marks) if marks else pa.array([], pa.list_(_MARK))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), listed], ["id", "n_words", "marks"])

    return mark


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow joined fingerprints to both sides; keep those that reach a whole window or short item."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ours, theirs = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint64).reshape(-1, SLOTS)
                        for c in ("around", "item_around"))
        same, lengths = ours == theirs, batch.column("length").to_numpy()
        long = lengths == WINDOW
        left = np.logical_and.accumulate(same[:, BEFORE - 1 :: -1], axis=1).sum(axis=1)
        right = np.logical_and.accumulate(same[:, BEFORE:], axis=1).sum(axis=1)
        whole = np.logical_and.accumulate(same, axis=1).sum(axis=1)
        reached = np.where(long, (right >= GRAM) & (left + right >= WINDOW), whole >= lengths)
        first = batch.column("word").to_numpy() - np.where(long, left, 0)
        width = np.where(long, left + right, lengths)
        keep = np.flatnonzero(reached)
        yield pa.RecordBatch.from_arrays(
            [batch.column("row").take(pa.array(keep)), batch.column("item").take(pa.array(keep)),
             pa.array(first[keep]), pa.array((first + width)[keep])], ["row", "item", "first", "until"])


def _covered(spans: str) -> Column:
    """How many words a sorted array of spans covers, overlaps counted once."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("until"))
    return F.aggregate(
        spans, start, lambda so_far, span: F.struct(
            (so_far["n"] + F.greatest(F.lit(0), span["until"] - F.greatest(so_far["until"], span["first"]))).alias("n"),
            F.greatest(so_far["until"], span["until"]).alias("until")), lambda so_far: so_far["n"])


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the words of documents that lie in a passage of a benchmark.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Words are runs of ASCII letters and digits
    and all characters beyond ASCII, A-Z lower-cased. A passage is any
    :data:`WINDOW` consecutive words of an item, or all words of a shorter one.

    Returns one row per document row: ``doc_id, n_words, n_hit`` (words inside a
    passage), ``item_ids`` (distinct items with a passage there, as sorted strings)
    and ``spans`` (sorted, may overlap: first word and the one after the last). A
    null or empty text has no words and matches nothing; neither does such an item.
    An item without an id marks words but is not listed. An empty table of documents
    gives no rows.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("id"), F.col("text").cast("string").alias("text"))
                   .mapInArrow(_marks(None, None), f"id string, n_words long, marks {_MARK_SQL}")
                   .select(F.col("id").alias("item"), F.inline("marks"))
                   .select("item", "fingerprint", "length", F.col("around").alias("item_around")).distinct(), "benchmark")
    lengths = [row[0] for row in items.where(F.col("length") < WINDOW).select("length").distinct().collect()]
    marked = stored(documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(_marks(sorted(lengths), bitmap_of(items, "fingerprint")), f"id long, n_words long, marks {_MARK_SQL}")
                    .withColumn("row", F.monotonically_increasing_id()), "documents")
    met = marked.select("row", F.inline("marks")).join(items, ["fingerprint", "length"]).select(
        "row", "word", "length", "around", "item", "item_around")
    hits = met.mapInArrow(_extend, "row long, item string, first long, until long").groupBy("row").agg(
        F.array_sort(F.collect_set(F.struct("first", "until"))).alias("spans"),
        F.array_sort(F.collect_set("item")).alias("item_ids"))
    return marked.select("row", "id", "n_words").join(hits, "row", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce(_covered("spans"), F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<first:bigint,until:bigint>>")).alias("spans"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the benchmark words and items found in them."""
    found = benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
