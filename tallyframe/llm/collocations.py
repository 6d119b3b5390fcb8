"""Phrases whose words keep company, counted by Rabin-Karp fingerprints.

Prefix sums of a polynomial over word hashes give the fingerprint of any run of
words from two of its entries. Tasks send fingerprints with counts, not texts; a
run of words is only sent if both runs that are one word shorter are frequent.
Every frequent fingerprint keeps a pointer to a document that holds the phrase, from
which its text is read. A second hash of each occurrence tells whether different
phrases share a fingerprint; these are counted again by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.bitmaps import bitmap_of, may_hold
from tallyframe.llm.storage import stored
from tallyframe.llm.text_arrays import SpanHashes, TextRun, mix, text_runs
from tallyframe.sources.tables import read_table

LEAST_COUNT = 10
LONGEST = 3
#: A shorter phrase drops out if a longer one around it has at least this share of its count, in percent.
ABSORBED_PERCENT = 50

#: Bytes that end a piece of text; phrases do not cross them.
_PIECE_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_SEPARATORS = _PIECE_ENDS | np.isin(np.arange(256), [0x20, 0x09])

#: Fingerprints that a task sums up before it sends them.
MOST_HELD = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


class _Run:
    """The words of a run of texts and the fingerprints of their phrases."""

    def __init__(self, run: TextRun, salts: np.ndarray, fingerprint_bits: int):
        words = run.words(_SEPARATORS)
        self.run, self.words = run, words
        self.text = np.repeat(np.arange(len(run)), np.diff(words.text_offsets))
        ends_before = np.cumsum(_PIECE_ENDS[run.data]) if len(run.data) else np.zeros(0, dtype=np.int64)
        #: Words with the same number lie in one piece of one text.
        self.piece = ends_before[words.starts] + self.text
        self.salts = salts[self.text]
        self.mask = np.uint64((1 << fingerprint_bits) - 1)
        hashes = words.hashes()
        self.down = _powers(_INVERSE, len(hashes) + 1)
        self.sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * _powers(_BASE, len(hashes)))])

    def fingerprints(self, length: int) -> np.ndarray:
        """Fingerprints of the phrases of ``length`` words that start at each word."""
        count = max(0, len(self.words) - length + 1)
        spans = (self.sums[length : length + count] - self.sums[:count]) * self.down[:count]
        return mix(spans + self.salts[:count] + np.uint64(length)) & self.mask

    def whole(self, length: int) -> np.ndarray:
        """Whether the phrase of ``length`` words at each word lies in one piece."""
        count = max(0, len(self.words) - length + 1)
        return self.piece[:count] == self.piece[length - 1 : length - 1 + count]

    def checks(self, first: np.ndarray, length: int) -> np.ndarray:
        """A hash of phrases that does not depend on the one used for fingerprints."""
        folded = np.where((self.run.data >= 65) & (self.run.data <= 90), self.run.data + 32, self.run.data).astype(np.uint8)
        own = SpanHashes(folded).between(self.words.starts, self.words.ends)
        joined = np.zeros(len(first), dtype=np.uint64)
        for k in range(length):
            joined = mix(joined + own[first + k])
        return joined

    def phrase(self, first: int, length: int) -> str:
        data = self.run.data
        spans = zip(self.words.starts[first : first + length].tolist(), self.words.ends[first : first + length].tolist(), strict=True)
        return b" ".join(data[a:b].tobytes() for a, b in spans).lower().decode()


def _runs(batch: pa.RecordBatch, fingerprint_bits: int) -> Iterator[_Run]:
    salts = batch.column("salt").to_numpy().view(np.uint64)
    for run in text_runs(batch.column("text")):
        yield _Run(run, salts[run.first : run.first + len(run)], fingerprint_bits)


_COUNTED = "fingerprint long, n long, low long, high long, row long"


def _summed(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    keys, n, low, high, row = (np.concatenate(column) for column in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    if not len(starts):
        return keys, n, low, high, row
    return (keys[starts], np.add.reduceat(n[order], starts), np.minimum.reduceat(low[order], starts),
            np.maximum.reduceat(high[order], starts), np.minimum.reduceat(row[order], starts))


def _count(length: int, shorter: np.ndarray | None, fingerprint_bits: int):
    """Sum the phrases of one length whose parts may be frequent by fingerprint."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0

        def rows() -> pa.RecordBatch:
            keys, n, low, high, row = _summed(parts)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(n), pa.array(low), pa.array(high), pa.array(row)],
                ["fingerprint", "n", "low", "high", "row"])

        for batch in batches:
            numbers = batch.column("row").to_numpy()
            for run in _runs(batch, fingerprint_bits):
                use = run.whole(length)
                if shorter is not None and len(use):
                    frequent = may_hold(shorter, run.fingerprints(length - 1))
                    use = use & frequent[:-1] & frequent[1:]
                first = np.flatnonzero(use)
                checks = run.checks(first, length).view(np.int64)
                new = _summed([(run.fingerprints(length)[first], np.ones(len(first), dtype=np.int64), checks, checks,
                                numbers[run.run.first + run.text[first]])])
                parts.append(new)
                held += len(new[0])
                if held > MOST_HELD:
                    parts = [_summed(parts)]
                    held = len(parts[0][0])
                    if held > MOST_HELD // 2:
                        yield rows()
                        parts, held = [], 0
        if parts:
            yield rows()

    return count


def _read(fingerprint_bits: int):
    """Documents with the fingerprints that point to them -> the phrases."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lengths, keys, phrases = [], [], [], []
            wanted = batch.column("wanted")
            for run in _runs(batch, fingerprint_bits):
                by_length: dict[int, np.ndarray] = {}
                for text in range(len(run.run)):
                    begin, end = run.words.text_offsets[text : text + 2].tolist()
                    asked = wanted[run.run.first + text].values
                    of_length = asked.field("length").to_numpy()
                    for length in np.unique(of_length).tolist():
                        if length not in by_length:
                            by_length[length] = run.fingerprints(length)
                        own = by_length[length][begin : end - length + 1]
                        order = np.argsort(own, kind="stable")
                        mine = asked.field("fingerprint").to_numpy()[of_length == length]
                        first = begin + order[np.searchsorted(own, mine.view(np.uint64), sorter=order)]
                        phrases.extend(run.phrase(i, length) for i in first.tolist())
                        keys.append(mine)
                        lengths.extend([length] * len(mine))
                        texts.extend([run.run.first + text] * len(mine))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(texts, pa.int64())), pa.array(lengths, pa.int32()),
                 pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *keys])), pa.array(phrases, pa.string())],
                ["lang", "length", "fingerprint", "phrase"])

    return read


def _spell_out(length: int, shared: np.ndarray, fingerprint_bits: int):
    """Count phrases by their text where their fingerprint may be shared."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _runs(batch, fingerprint_bits):
                keys = run.fingerprints(length)
                first = np.flatnonzero(run.whole(length) & may_hold(shared, keys))
                texts = [run.phrase(i, length) for i in first.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[first].view(np.int64)), batch.column("lang").take(pa.array(run.run.first + run.text[first])),
                     pa.array(texts, pa.string())], ["fingerprint", "lang", "phrase"])

    return count


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                     fingerprint_bits: int = 64) -> DataFrame:
    """Count all phrases of up to ``longest`` words that occur often enough in a language.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored. Texts are
    cut into pieces at ``. , ; : ! ?`` and line ends, pieces into words at spaces and
    tabs; A-Z are lower-cased. Returns ``lang, length, phrase, f`` for every phrase
    with at least ``least_count`` occurrences, overlapping ones included. A null
    language is ``und``; null and empty texts hold nothing.

    Fewer ``fingerprint_bits`` only make more phrases share fingerprints and be
    counted again.
    """
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = stored(documents.select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), F.col("text").cast("string").alias("text"))
                   .withColumn("row", F.monotonically_increasing_id()), "texts")
    counted, shorter = None, None
    for length in range(1, longest + 1):
        sums = (texts.select("row", "salt", "text").mapInArrow(_count(length, shorter, fingerprint_bits), _COUNTED)
                .groupBy("fingerprint").agg(F.sum("n").alias("f"), F.min("low").alias("low"), F.max("high").alias("high"),
                                            F.min("row").alias("row")))
        frequent = stored(sums.where(F.col("f") >= least_count).select(
            F.lit(length).alias("length"), "fingerprint", "f", "row", (F.col("low") != F.col("high")).alias("shared")), "phrases")
        shorter = bitmap_of(frequent, "fingerprint") if length < longest else None
        counted = frequent if counted is None else counted.unionByName(frequent)

    pointed = counted.where("not shared").groupBy("row").agg(F.collect_list(F.struct("length", "fingerprint")).alias("wanted"))
    read = texts.join(pointed, "row").select("lang", "salt", "text", "wanted")
    phrases = read.mapInArrow(_read(fingerprint_bits), "lang string, length int, fingerprint long, phrase string").join(
        counted.where("not shared").select("length", "fingerprint", "f"), ["length", "fingerprint"])
    out = phrases.select("lang", "length", "phrase", "f")
    for row in counted.where("shared").select("length").distinct().collect():
        length = row["length"]
        shared = counted.where(F.col("shared") & (F.col("length") == length)).select("fingerprint")
        spelled = texts.select("salt", "lang", "text").mapInArrow(
            _spell_out(length, bitmap_of(shared, "fingerprint"), fingerprint_bits), "fingerprint long, lang string, phrase string")
        again = spelled.join(shared, "fingerprint", "left_semi").groupBy("lang", "phrase").agg(F.count("*").alias("f"))
        out = out.unionByName(again.where(F.col("f") >= least_count).select("lang", F.lit(length).alias("length"), "phrase", "f"))
    return out


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.diff(run.words(_SEPARATORS).text_offsets) for run in text_runs(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang"), pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *counts]))], ["lang", "n"])


def collocations(documents: DataFrame, top: int = 2000, longest: int = LONGEST, least_count: int = LEAST_COUNT,
                 fingerprint_bits: int = 64) -> DataFrame:
    """Rank the phrases of each language by how much more often than by chance their parts meet.

    Input and phrases are those of :func:`frequent_phrases`; phrases of two words
    and more are candidates. A phrase that occurs ``a`` times, cut into parts that
    occur ``l`` and ``r`` times, scores floor(1000000 * a * a / (l * r)), in exact
    arithmetic; its lowest cut counts (ties: the first). A phrase drops out if a
    longer candidate around it has at least half its count.

    Returns the first ``top`` of each language by score, ``a`` and phrase: ``lang,
    rank, phrase, a, l, r, n`` (words of the language) and ``score``. An empty table,
    or one without frequent phrases, gives no rows.
    """
    counts = stored(frequent_phrases(documents, longest, least_count, fingerprint_bits), "counts")
    totals = (documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
              .mapInArrow(_count_words, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n")))
    candidates = counts.where("length > 1").withColumn("words", F.split("phrase", " "))

    def part(first: str, size: str) -> Column:
        return F.array_join(F.expr(f"slice(words, {first}, {size})"), " ")

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, length - 1)"))).select(
        "lang", "phrase", F.col("f").alias("a"), "k", part("1", "k").alias("left"), part("k + 1", "length - k").alias("right"))
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
              .withColumn("score", F.expr("cast(a as decimal(19,0)) * cast(a as decimal(19,0)) * 1000000bd "
                                          "div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut")).select(
        "lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")
    inside = (candidates.where("length > 2").withColumn("size", F.explode(F.expr("sequence(2, length - 1)")))
              .withColumn("first", F.explode(F.expr("sequence(1, length - size + 1)")))
              .groupBy("lang", part("first", "size").alias("phrase")).agg(F.max("f").alias("around")))
    left = lowest.join(inside, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < ABSORBED_PERCENT * F.col("a"))).drop("around")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language may hold most phrases, so its best are first sought in 64 shares of it.
    shares = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = left.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 collocations of every language in all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
