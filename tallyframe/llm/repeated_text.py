"""Removal of passages that an earlier document holds already.

A byte goes when it lies in a string of :data:`LENGTH` bytes that also starts in
a document with a smaller id. Such strings are found exactly, in four steps:

1. Documents are dealt to shards. Every window of LENGTH bytes is marked by the
   least hash of the short strings in it; equal windows have equal marks.
2. Marks that occur in two documents are found by mark bucket.
3. Stretches of windows under such a mark go to its bucket, each distinct one
   once per shard. There their suffixes are sorted in small shards, whose
   Burrows-Wheeler transforms are merged; suffixes with a common prefix of LENGTH
   bytes share an interval, and its smallest document id is the first holder.
4. The shards get these ids back and cut their documents.

Texts are shuffled once. The inside of a passage in many documents reaches a
bucket once per shard. At its ends, and around a common phrase, stretches reach
into text that differs per document; where a mark has many such stretches, their
windows are dealt to further buckets by a hash of their bytes, so that no task
gets them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tallyframe.llm.bwt import SEPARATOR, least_by_repeat
from tallyframe.llm.text_arrays import SpanHashes, TextRun, mix, text_runs
from tallyframe.sources.tables import read_table

LENGTH = 50
#: Bytes of the strings whose least hash marks a window.
MARK_BYTES = 24
SHARD_BYTES = 8_000_000
#: Bytes of text that are hashed at a time; small enough for a core's cache.
RUN_BYTES = 1 << 17
#: Suffixes that are sorted directly; larger sets are merged from such parts.
SORTED_SUFFIXES = 1 << 17

#: Distinct stretches of a mark that a shard does not report.
FEW_STRETCHES = 8
#: Distinct stretches under one mark that go to one bucket, at most.
MOST_STRETCHES = 1 << 15

_HALF = np.uint64(32)

NO_DOCUMENT = np.iinfo(np.int64).max


class Stretches:
    """Runs of windows with one mark, in the texts of a shard.

    ``start`` and ``windows`` give each run's first byte (in its text run) and
    number of windows, ``text`` the number of its text, ``mark`` its mark and
    ``content`` a hash of its bytes.
    """

    def __init__(self, run: TextRun):
        size, spread = len(run.data), LENGTH - MARK_BYTES + 1
        ends = run.offsets[1:] - LENGTH + 1
        if size < LENGTH or not (ends > run.offsets[:-1]).any():
            self.start = self.windows = self.text = np.zeros(0, dtype=np.int64)
            self.mark = self.content = np.zeros(0, dtype=np.uint64)
            return
        sums = SpanHashes(run.data)
        least, reach = sums.of_length(MARK_BYTES), 1
        while 2 * reach <= spread:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if reach < spread:
            least = np.minimum(least[: size - LENGTH + 1], least[spread - reach :])
        # Windows must not cross texts: those that may start are counted per text.
        change = np.zeros(len(least) + 1, dtype=np.int8)
        full = ends > run.offsets[:-1]
        np.add.at(change, run.offsets[:-1][full], 1)
        np.add.at(change, ends[full], -1)
        inside = np.cumsum(change[:-1]).astype(bool)
        fresh = inside.copy()
        fresh[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
        stop = inside.copy()
        stop[:-1] &= (least[1:] != least[:-1]) | ~inside[1:]
        self.start = np.flatnonzero(fresh)
        self.windows = np.flatnonzero(stop) + 1 - self.start
        self.text = np.searchsorted(run.offsets, self.start, side="right") - 1
        self.mark = mix(least[self.start])
        self.content = sums.between(self.start, self.start + self.windows + LENGTH - 1)

    def add_windows(self, run: TextRun, of: np.ndarray, parts: np.ndarray, buckets: int) -> None:
        """Add each window of some stretches as a stretch of its own.

        Its bytes choose one of the mark's parts, each of which has a bucket after the first ones.
        """
        counts = self.windows[of]
        owner = np.repeat(of, counts)
        start = self.start[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        content = SpanHashes(run.data).between(start, start + LENGTH)
        part = mix(self.mark[owner] ^ mix(content % np.repeat(parts, counts) + np.uint64(1)))
        bucket = np.uint64(buckets) + part % np.uint64((1 << 32) - buckets)
        self.text = np.concatenate([self.text, self.text[owner]])
        self.mark = np.concatenate([self.mark, self.mark[owner] >> _HALF << _HALF | bucket])
        self.start = np.concatenate([self.start, start])
        self.windows = np.concatenate([self.windows, np.ones(len(owner), dtype=self.windows.dtype)])
        self.content = np.concatenate([self.content, content])


class Shard:
    """The documents of a shard in a fixed order, whichever way they arrive."""

    def __init__(self, table: pa.Table):
        ids = table.column("_order_id").to_pylist()
        texts = table.column("text").to_pylist()
        order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i] or ""))
        self.table = table.take(pa.array(order, pa.int64())) if len(order) else table
        self.ids = np.array([ids[i] for i in order], dtype=np.int64)
        self.number = table.column("_shard")[0].as_py() if len(order) else None

    def stretches(self, buckets: int, answers: pa.Table | None = None) -> Iterator[tuple[TextRun, Stretches, np.ndarray]]:
        """Text runs with their stretches and which of these have a mark that the answers name.

        Stretches of marks that have several parts are taken window by window.
        """
        wanted, (split, parts) = (None, (None, None)) if answers is None else (_wanted(answers), _split(answers))
        for run in text_runs(self.table.column("text"), RUN_BYTES):
            found = Stretches(run)
            # 32 bits tell marks apart within a bucket, whose number takes the other half.
            found.mark = found.mark >> _HALF << _HALF | found.mark % np.uint64(buckets)
            chosen = np.arange(len(found.mark))
            if wanted is not None:
                place = np.minimum(np.searchsorted(wanted, found.mark), max(len(wanted) - 1, 0))
                chosen = np.flatnonzero(wanted[place] == found.mark) if len(wanted) else chosen[:0]
            if split is not None and len(split):
                place = np.minimum(np.searchsorted(split, found.mark[chosen]), len(split) - 1)
                apart = split[place] == found.mark[chosen]
                whole = len(found.mark)
                found.add_windows(run, chosen[apart], parts[place[apart]], buckets)
                chosen = np.concatenate([chosen[~apart], np.arange(whole, len(found.mark))])
            yield run, found, chosen


def _by_bucket(marks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """The positions of the marks of every bucket."""
    bucket = (marks & np.uint64(0xFFFFFFFF)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    starts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(order)], strict=True):
        yield int(bucket[order[a]]), order[a:b]


_MARKS = "bucket long, shard long, once binary, often binary, many binary"


def _distinct_stretches(marks: np.ndarray, mark: np.ndarray, content: np.ndarray) -> np.ndarray:
    """How many distinct stretches each of the sorted marks has; 0 stands for a few."""
    place = np.searchsorted(marks, mark)
    busy = np.flatnonzero((np.bincount(place, minlength=len(marks)) > FEW_STRETCHES)[place])
    _, one = np.unique(content[busy], return_index=True)
    counts = np.bincount(place[busy[one]], minlength=len(marks))
    return np.where(counts > FEW_STRETCHES, counts, 0).astype(np.uint32)


def _marks(buckets: int):
    def marks(table: pa.Table) -> pa.Table:
        shard = Shard(table)
        found_all = [np.zeros((3, 0), dtype=np.uint64)]
        for run, found, _ in shard.stretches(buckets):
            found_all.append(np.stack([found.mark, shard.ids[run.first + found.text].view(np.uint64), found.content]))
        mark, doc, content = np.concatenate(found_all, axis=1)
        order = np.lexsort([doc, mark])
        every, mark, doc, content = mark[order], mark[order], doc[order], content[order]
        new = np.ones(len(mark), dtype=bool)
        new[1:] = (mark[1:] != mark[:-1]) | (doc[1:] != doc[:-1])
        mark, counts = np.unique(mark[new], return_counts=True)
        short, many = (mark >> _HALF).astype(np.uint32), _distinct_stretches(mark, every, content)
        rows = [(bucket, short[at][counts[at] == 1].tobytes(), short[at][counts[at] > 1].tobytes(),
                 np.stack([short[at], many[at]], axis=1)[many[at] > 0].tobytes())
                for bucket, at in _by_bucket(mark)]
        return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int64()),
                         "shard": pa.array([shard.number] * len(rows), pa.int64()),
                         "once": pa.array([r[1] for r in rows], pa.binary()),
                         "often": pa.array([r[2] for r in rows], pa.binary()),
                         "many": pa.array([r[3] for r in rows], pa.binary())})

    return marks


def _joined(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in all rows of a binary column, and how many each row has."""
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), dtype=kind), np.array([len(v) for v in values]) // np.dtype(kind).itemsize


#: What goes back to a shard: marks that others have too and which of them have parts, or first holders of its stretches.
_ANSWERS = "shard long, marks binary, split binary, stretch binary, first binary, windows binary, holder binary"
_ANSWER_FIELDS = ["shard", "marks", "split", "stretch", "first", "windows", "holder"]


def _answers(shards: list[int], **columns: list[bytes]) -> pa.Table:
    return pa.table({"shard": pa.array(shards, pa.int64())} | {
        name: pa.array(columns.get(name, [None] * len(shards)), pa.binary()) for name in _ANSWER_FIELDS[1:]})


def _shared_marks(table: pa.Table) -> pa.Table:
    once, n_once = _joined(table.column("once"), np.uint32)
    often, n_often = _joined(table.column("often"), np.uint32)
    shards = table.column("shard").to_numpy()
    marks = np.concatenate([once, often])
    source = np.concatenate([np.repeat(np.arange(len(shards)), n_once), np.repeat(np.arange(len(shards)), n_often)])
    distinct, place, counts = np.unique(marks, return_inverse=True, return_counts=True)
    shared = (counts > 1)[place]
    shared[len(once):] = True
    # Shards that report no number have a few stretches at most.
    many = _joined(table.column("many"), np.uint32)[0].reshape(-1, 2).astype(np.int64)
    stretches = FEW_STRETCHES * counts
    np.add.at(stretches, np.searchsorted(distinct, many[:, 0]), many[:, 1])
    # As windows, a stretch takes this many bytes; a part gets as many as a shard has.
    parts = stretches * (LENGTH - MARK_BYTES + 1) * LENGTH // SHARD_BYTES + 1
    parts[stretches <= MOST_STRETCHES] = 0
    bucket = np.uint32(table.column("bucket")[0].as_py()).tobytes()
    marks, parts, source = marks[shared], parts[place][shared].astype(np.uint32), source[shared]
    order = np.argsort(source, kind="stable")
    cuts = np.searchsorted(source[order], np.arange(len(shards) + 1))
    full = [i for i in range(len(shards)) if cuts[i + 1] > cuts[i]]
    own = [order[cuts[i] : cuts[i + 1]] for i in full]
    split = [at[parts[at] > 0] for at in own]
    return _answers([int(shards[i]) for i in full], marks=[bucket + marks[at].tobytes() for at in own],
                    split=[bucket + marks[at].tobytes() + parts[at].tobytes() if len(at) else None for at in split])


def _wanted(answers: pa.Table) -> np.ndarray:
    """All marks in the answers, whose rows hold a bucket's number and then its half marks."""
    rows = [np.frombuffer(v, dtype=np.uint32).astype(np.uint64) for v in answers.column("marks").drop_null().to_pylist()]
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(row[1:] << _HALF | row[0] for row in rows)]))


def _split(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The marks with parts, sorted, and how many; rows hold a bucket's number, its half marks and their parts."""
    rows = [np.frombuffer(v, dtype=np.uint32).astype(np.uint64) for v in answers.column("split").drop_null().to_pylist()]
    marks = np.concatenate([np.zeros(0, np.uint64), *(row[1 : len(row) // 2 + 1] << _HALF | row[0] for row in rows)])
    parts = np.concatenate([np.zeros(0, np.uint64), *(row[len(row) // 2 + 1 :] for row in rows)])
    order = np.argsort(marks)
    return marks[order], parts[order]


_STRETCHES = ("bucket long, shard long, stretch binary, mark binary, content binary, windows binary, "
              "first_id binary, id_range binary, text binary")


def _stretches(buckets: int):
    def stretches(documents: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(documents)
        fields = {name: [] for name in ("content", "mark", "windows", "doc", "text")}
        for run, found, chosen in shard.stretches(buckets, answers):
            fields["content"].append(found.content[chosen])
            fields["mark"].append(found.mark[chosen])
            fields["windows"].append(found.windows[chosen])
            fields["doc"].append(shard.ids[run.first + found.text[chosen]])
            data = run.data.tobytes()
            fields["text"].extend(data[a : a + n + LENGTH - 1] for a, n in zip(
                found.start[chosen].tolist(), found.windows[chosen].tolist(), strict=True))
        rows: list[tuple] = []
        if fields["text"]:
            content, doc = np.concatenate(fields["content"]), np.concatenate(fields["doc"])
            distinct, one, place = np.unique(content, return_index=True, return_inverse=True)
            first, last = np.full(len(distinct), NO_DOCUMENT), np.full(len(distinct), np.iinfo(np.int64).min)
            np.minimum.at(first, place, doc)
            np.maximum.at(last, place, doc)
            spread = last - first
            mark, windows = np.concatenate(fields["mark"])[one], np.concatenate(fields["windows"])[one]
            for bucket, at in _by_bucket(mark):
                # Within a bucket half a mark tells it from others; most stretches have one document, thus range 0.
                rows.append((bucket, shard.number, at.astype(np.uint32).tobytes(),
                             (mark[at] >> _HALF).astype(np.uint32).tobytes(), distinct[at].tobytes(),
                             windows[at].astype(np.uint32).tobytes(), first[at].tobytes(), spread[at].tobytes(),
                             b"".join(fields["text"][i] for i in one[at])))
        names = ["bucket", "shard", "stretch", "mark", "content", "windows", "first_id", "id_range", "text"]
        columns = list(zip(*rows, strict=True)) if rows else [[]] * len(names)
        return pa.table({n: pa.array(c, pa.int64() if n in ("bucket", "shard") else pa.binary())
                         for n, c in zip(names, columns, strict=True)})

    return stretches


def _least_holders(texts: list[bytes], windows: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The smallest id of a document that holds each window, stretch after stretch."""
    separator = bytes([SEPARATOR])
    sizes = np.array([len(t) + 1 for t in texts])
    part = (np.cumsum(sizes) - 1) // SORTED_SUFFIXES
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=part[-1] + 1))
    shards, starts, values = [], [], []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        shards.append(np.frombuffer(separator.join(texts[a:b]) + separator, dtype=np.uint8))
        counts = windows[a:b]
        skipped = np.cumsum(sizes[a:b]) - sizes[a:b] - (np.cumsum(counts) - counts)
        starts.append(np.repeat(skipped, counts) + np.arange(counts.sum()))
        values.append(np.repeat(first[a:b], counts))
    return least_by_repeat(shards, starts, values, LENGTH)


def _first_holders(table: pa.Table) -> pa.Table:
    """Find the first document with each window of a bucket's stretches."""
    shards = table.column("shard").to_numpy()
    content, n_rows = _joined(table.column("content"), np.uint64)
    columns = {name: _joined(table.column(name), kind)[0] for name, kind in (
        ("stretch", np.uint32), ("mark", np.uint32), ("windows", np.uint32), ("first_id", np.int64), ("id_range", np.int64))}
    last_id = columns["first_id"] + columns["id_range"]
    source = np.repeat(np.arange(len(shards)), n_rows)
    lengths = columns["windows"].astype(np.int64) + LENGTH - 1
    _, one, place = np.unique(content, return_index=True, return_inverse=True)
    first = np.full(len(one), NO_DOCUMENT)
    np.minimum.at(first, place, columns["first_id"])
    windows, mark = columns["windows"][one].astype(np.int64), columns["mark"][one]
    # Equal stretches are one by now. Only different ones under one mark can share a part.
    _, mark_place, mark_counts = np.unique(mark, return_inverse=True, return_counts=True)
    partly = np.flatnonzero(mark_counts[mark_place] > 1)
    whole = np.flatnonzero(mark_counts[mark_place] == 1)
    owner, at, length, holder = whole, np.zeros(len(whole), np.int64), windows[whole], first[whole]
    if len(partly):
        text = b"".join(table.column("text").to_pylist())
        ends = np.cumsum(lengths)
        cut = [text[ends[i] - lengths[i] : ends[i]] for i in one[partly]]
        holders = _least_holders(cut, windows[partly], first[partly])
        begins = np.cumsum(windows[partly]) - windows[partly]
        new = np.diff(holders, prepend=-1) != 0
        new[begins] = True
        spans = np.flatnonzero(new)
        stretch = np.searchsorted(begins, spans, side="right") - 1
        owner = np.concatenate([owner, partly[stretch]])
        at = np.concatenate([at, spans - begins[stretch]])
        length = np.concatenate([length, np.diff(spans, append=len(holders))])
        holder = np.concatenate([holder, holders[spans]])
    order = np.argsort(owner, kind="stable")
    flat = at[order], length[order], holder[order]
    counts = np.bincount(owner, minlength=len(one))
    starts = np.cumsum(counts) - counts
    # Every shard gets the spans of its stretches, unless none of its documents is later than the holder.
    repeat = counts[place]
    row = np.repeat(np.arange(len(place)), repeat)
    span = np.repeat(starts[place] - (np.cumsum(repeat) - repeat), repeat) + np.arange(len(row))
    useful = flat[2][span] < last_id[row]
    row, span = row[useful], span[useful]
    bounds = np.searchsorted(source[row], np.arange(len(shards) + 1))
    full = [i for i in range(len(shards)) if bounds[i + 1] > bounds[i]]

    def cut_up(values: np.ndarray, kind: type) -> list[bytes]:
        return [values[bounds[i] : bounds[i + 1]].astype(kind).tobytes() for i in full]

    return _answers([int(shards[i]) for i in full], stretch=cut_up(columns["stretch"][row], np.uint32),
                    first=cut_up(flat[0][span], np.uint32), windows=cut_up(flat[1][span], np.uint32),
                    holder=cut_up(flat[2][span], np.int64))


def _whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Keep characters of which a byte is kept."""
    character = np.cumsum((data & 0xC0) != 0x80)
    kept = np.zeros(int(character[-1]) + 1 if len(data) else 1, dtype=bool)
    kept[character[~removed]] = True
    return ~kept[character]


def _cut(buckets: int, names: list[str], whole_characters: bool):
    def cut(documents: pa.Table, answers: pa.Table) -> pa.Table:
        shard = Shard(documents)
        if not len(shard.ids):
            return documents.select(names[:-4]).append_column("n_bytes", pa.array([], pa.int64())).append_column(
                "n_removed", pa.array([], pa.int64())).append_column("n_spans", pa.array([], pa.int64())).append_column(
                "kept", pa.array([], pa.binary()))
        held = answers.filter(pc.is_valid(answers.column("holder")))
        stretch, first, windows, holder = (_joined(held.column(c), k)[0].astype(np.int64) for c, k in (
            ("stretch", np.uint32), ("first", np.uint32), ("windows", np.uint32), ("holder", np.int64)))
        order = np.argsort(stretch, kind="stable")
        stretch, first, windows, holder = stretch[order], first[order], windows[order], holder[order]
        # The distinct stretches are numbered as they were when they were sent out.
        runs = list(shard.stretches(buckets, answers))
        distinct = np.unique(np.concatenate([np.zeros(0, np.uint64), *(found.content[chosen] for _, found, chosen in runs)]))
        sizes, removed_sizes, spans, kept = [], [], [], []
        for run, found, chosen in runs:
            number = np.searchsorted(distinct, found.content[chosen])
            low, high = np.searchsorted(stretch, number), np.searchsorted(stretch, number, side="right")
            counts = high - low
            row = np.repeat(chosen, counts)
            span = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(len(row))
            later = holder[span] < shard.ids[run.first + found.text[row]]
            begin = found.start[row[later]] + first[span[later]]
            change = np.zeros(len(run.data) + 1, dtype=np.int32)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + windows[span[later]] + LENGTH - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            if whole_characters:
                removed = _whole_characters(run.data, removed)
            for a, b in zip(run.offsets[:-1].tolist(), run.offsets[1:].tolist(), strict=True):
                gone = removed[a:b]
                sizes.append(b - a)
                removed_sizes.append(int(np.count_nonzero(gone)))
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0]) if b > a else 0)
                kept.append(run.data[a:b][~gone].tobytes())
        out = shard.table.select(names[:-4])
        for name, values, kind in zip(names[-4:], (sizes, removed_sizes, spans, kept), (pa.int64(),) * 3 + (pa.binary(),), strict=True):
            out = out.append_column(name, pa.array(values, kind))
        return out

    return cut


def remove_repeated_text(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Cut from every document what an earlier document holds already.

    ``documents`` needs ``doc_id`` (long) and ``text``. A byte is removed when a
    string of 50 bytes that covers it also starts in a document with a smaller
    id; strings are compared on the input and never cross documents. With
    ``whole_characters`` a character stays when one of its bytes does, so that the
    rest is valid text.

    Returns all columns, and ``n_bytes, n_removed, n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes), which replace columns of these
    names. A null text has no bytes. Rows with equal ids never remove each
    other's text; a null id counts as later than all others.
    """
    results = ["n_bytes", "n_removed", "n_spans", "kept"]
    inputs = documents.drop(*results, "_order_id", "_shard").withColumn("text", F.col("text").cast("string"))
    size = inputs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    dealt = inputs.withColumn("_order_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(int(NO_DOCUMENT) - 1))).withColumn(
        "_shard", F.pmod(F.xxhash64("_order_id", "text"), F.lit(shards)))
    by_shard = dealt.groupBy("_shard")
    shared = by_shard.applyInArrow(_marks(shards), _MARKS).groupBy("bucket").applyInArrow(_shared_marks, _ANSWERS)
    sent = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(_stretches(shards), _STRETCHES)
    holders = sent.groupBy("bucket").applyInArrow(_first_holders, _ANSWERS)
    schema = StructType([*inputs.schema.fields, *(StructField(n, LongType()) for n in results[:3]), StructField("kept", BinaryType())])
    return by_shard.cogroup(shared.unionByName(holders).groupBy("shard")).applyInArrow(
        _cut(shards, schema.names, whole_characters), schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is removed from every document, with a digest of the rest."""
    cut = remove_repeated_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
