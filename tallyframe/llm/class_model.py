"""A class-based bigram language model, learned and applied on Spark.

Every training word belongs to one of :data:`CLASSES` classes. The most frequent
words are assigned by exchange clustering: in turns, each half of them moves to the
class that makes the corpus most likely. Every other word then takes the same step
once, by the classes around its own occurrences. The probability of a token is that
of its class after the class before it, times that of the token within its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.llm.text_arrays import TextRun, text_runs
from tallyframe.sources.tables import read_table

#: Words that move in turns, at most; their pair counts are bounded by the square.
CLUSTERED_WORDS = 16_384
#: Words whose counts and classes every task holds, at most; those of all others are joined.
FREQUENT_WORDS = 262_144
CLASSES = 64
ROUNDS = 8

#: Beside the classes, a token can follow a word that the task does not hold, or the start of a text.
OTHER, BOUNDARY = CLASSES, CLASSES + 1
CONTEXTS = CLASSES + 2
#: What can follow: a class or the end of the text.
END = CLASSES

_TRANSITION_WEIGHT = 20.0


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)


class _Counter:
    """Sums counts by 64-bit key, a bounded number of keys at a time."""

    def __init__(self, most: int = 3_000_000):
        self.most, self.held, self.keys, self.counts = most, 0, [], []

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take keys; yields the sums so far when there are too many to hold."""
        distinct, counts = np.unique(keys, return_counts=True)
        self.keys.append(distinct)
        self.counts.append(counts)
        self.held += len(distinct)
        if self.held > self.most:
            keys, counts = _summed(self.keys, self.counts)
            self.keys, self.counts, self.held = [keys], [counts], len(keys)
            if self.held > self.most // 2:
                yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.keys:
            yield _summed(self.keys, self.counts)
        self.keys, self.counts, self.held = [], [], 0


@dataclass
class Vocabulary:
    """Words that tasks hold, sorted by hash, with their counts and symbols.

    A symbol is a number of its own for each word while the first words are
    clustered, and the word's class later.
    """

    keys: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position in the vocabulary of every key, and whether it is there."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return place, self.keys[place] == keys

    def symbols_of(self, keys: np.ndarray, missing: int) -> np.ndarray:
        place, there = self.find(keys)
        return np.where(there, self.symbols[place], missing) if len(self.keys) else np.full(len(keys), missing)


def _held(words: DataFrame, symbol: str | None, most: int) -> Vocabulary:
    """The most frequent words; without a symbol column they are numbered by falling count."""
    head = _frequent(words, most).toPandas()
    keys, counts = head["word"].to_numpy().astype(np.int64).view(np.uint64), head["n"].to_numpy().astype(np.int64)
    symbols = np.empty(len(keys), dtype=np.int64)
    if symbol:
        symbols[:] = head[symbol]
    else:
        symbols[np.lexsort((keys, -counts))] = np.arange(len(keys))
    order = np.argsort(keys)
    return Vocabulary(keys[order], counts[order], symbols[order])


def _frequent(counts: DataFrame, most: int) -> DataFrame:
    """All words above the lowest count that leaves at most ``most`` of them."""
    level = F.floor(F.log2("n") * 16).cast("int")
    levels = sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True)
    lowest, words = None, 0
    for row in levels:
        words += row["words"]
        if words > most:
            break
        lowest = row["level"]
    return counts.where(level >= lowest) if lowest is not None else counts.where(F.lit(False))


def _with_boundaries(values: np.ndarray, offsets: np.ndarray, boundary: int) -> np.ndarray:
    """The values of all texts in a row, a boundary before each text and after the last."""
    return np.append(np.insert(values, offsets[:-1], boundary), boundary)


def _tallied(keys_of_run, split):
    """A task function that counts 64-bit keys of all texts; ``split`` turns them into the columns of the result."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter()
        for batch in batches:
            for run in text_runs(batch.column("text"), 1 << 22):
                for keys, n in counter.add(keys_of_run(run)):
                    yield pa.RecordBatch.from_pydict({**split(keys), "n": n})
        for keys, n in counter.rest():
            yield pa.RecordBatch.from_pydict({**split(keys), "n": n})

    return count


def _count_words(run: TextRun) -> np.ndarray:
    return run.words().hashes()


def _count_pairs(vocabulary: Vocabulary):
    """Pairs of neighbouring symbols: numbered words, then all others as one, then text boundaries."""
    size = CLUSTERED_WORDS + 2

    def keys(run: TextRun) -> np.ndarray:
        words = run.words()
        symbols = _with_boundaries(vocabulary.symbols_of(words.hashes(), size - 2), words.text_offsets, size - 1)
        return symbols[:-1] * size + symbols[1:]

    return _tallied(keys, lambda k: {"first": (k // size).astype(np.int32), "second": (k % size).astype(np.int32)})


def transition_probabilities(matrix: np.ndarray) -> np.ndarray:
    """Smoothed probability of each follower (column) in each context (row)."""
    overall = (matrix.sum(axis=0) + 1) / (matrix.sum() + matrix.shape[1])
    return (matrix + _TRANSITION_WEIGHT * overall) / (matrix.sum(axis=1, keepdims=True) + _TRANSITION_WEIGHT)


def best_classes(before: np.ndarray, after: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """The exchange step: for each word the class that makes its neighbours most likely.

    Row i of ``before`` and ``after`` counts the contexts on either side of word i;
    ``matrix`` counts which context follows which.
    """
    chance = np.log(transition_probabilities(matrix))
    tokens = np.log(matrix.sum(axis=0)[:CLASSES] + 1)
    return np.argmax(before @ chance[:, :CLASSES] + after @ chance[:CLASSES].T - before.sum(axis=1, keepdims=True) * tokens, axis=1)


def _sums_by_class(neighbours: DataFrame, class_of: np.ndarray) -> np.ndarray:
    """How often each context follows each other one."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * CONTEXTS)
        for batch in batches:
            for symbol, after, n in zip(batch.column("symbol").to_pylist(), batch.column("after"), batch.column("n_after"), strict=True):
                if after.is_valid:
                    total += np.bincount(class_of[symbol] * CONTEXTS + class_of[after.values.to_numpy()],
                                         weights=n.values.to_numpy(), minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["cell", "n"])

    return _matrix_of(neighbours.select("symbol", "after", "n_after").mapInArrow(add, "cell long, n long"), CONTEXTS)


def _matrix_of(cells: DataFrame, columns: int) -> np.ndarray:
    matrix = np.zeros(CONTEXTS * columns)
    for row in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        matrix[row["cell"]] = row["n"]
    return matrix.reshape(CONTEXTS, columns)


def _exchange(class_of: np.ndarray, matrix: np.ndarray, turn: int):
    """Move every second numbered word."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = batch.column("symbol").to_numpy()
            moving = np.flatnonzero((symbols < len(class_of) - 2) & (symbols % 2 == turn % 2))
            sides = []
            for side in ("before", "after"):
                counts = np.zeros((len(moving), CONTEXTS))
                for k, i in enumerate(moving.tolist()):
                    others = batch.column(side)[i]
                    if others.is_valid:
                        counts[k] = np.bincount(class_of[others.values.to_numpy()], minlength=CONTEXTS,
                                                weights=batch.column(f"n_{side}")[i].values.to_numpy())
                sides.append(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(symbols[moving]), pa.array(best_classes(*sides, matrix).astype(np.int32))], ["symbol", "class"])

    return move


def _cluster(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Exchange clustering over the pair table: the class of every symbol, and which context follows which."""
    def listed(own: str, other: str, name: str) -> DataFrame:
        entries = F.collect_list(F.struct(F.col(other).alias("s"), "n"))
        return pairs.groupBy(F.col(own).alias("symbol")).agg(entries.alias("e")).select(
            "symbol", F.col("e.s").alias(name), F.col("e.n").alias(f"n_{name}"))

    neighbours = stored(listed("first", "second", "after").join(listed("second", "first", "before"), "symbol", "full"), "neighbours")
    class_of = np.concatenate([np.arange(CLUSTERED_WORDS) % CLASSES, [OTHER, BOUNDARY]])
    for turn in range(ROUNDS):
        moved = neighbours.mapInArrow(_exchange(class_of, _sums_by_class(neighbours, class_of), turn), "symbol int, class int").toPandas()
        class_of = class_of.copy()
        class_of[moved["symbol"].to_numpy().astype(np.int64)] = moved["class"]
    return class_of, _sums_by_class(neighbours, class_of)


def _surroundings(clustered: Vocabulary):
    """Tokens of words without a class, with the contexts on either side, counted per task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch.column("text"), 1 << 22):
                words = run.words()
                keys = words.hashes()
                classes = clustered.symbols_of(keys, OTHER)
                chain = _with_boundaries(classes, words.text_offsets, BOUNDARY)
                at = np.arange(len(keys)) + np.repeat(np.arange(len(run)), np.diff(words.text_offsets)) + 1
                left = np.flatnonzero(classes == OTHER)
                around = chain[at[left] - 1] * CONTEXTS + chain[at[left] + 1]
                order = np.lexsort((around, keys[left]))
                word, around = keys[left][order], around[order]
                first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (around[1:] != around[:-1])])) if len(word) else order
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word[first].view(np.int64)), pa.array(around[first].astype(np.int32)),
                     pa.array(np.diff(np.append(first, len(word))).astype(np.int64))], ["word", "around", "n"])

    return count


def _join_classes(matrix: np.ndarray):
    """Words with the contexts around them -> their best classes."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            around, n = batch.column("around"), batch.column("n_around")
            owner = np.repeat(np.arange(batch.num_rows), around.value_lengths().to_numpy())
            cells, weights = around.flatten().to_numpy(), n.flatten().to_numpy()
            before, after = (np.bincount(owner * CONTEXTS + side, weights=weights, minlength=batch.num_rows * CONTEXTS)
                             .reshape(-1, CONTEXTS) for side in (cells // CONTEXTS, cells % CONTEXTS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(best_classes(before, after, matrix).astype(np.int32))], ["word", "class"])

    return assign


def word_classes(training: DataFrame) -> DataFrame:
    """Every distinct word of ``text`` by its hash, with its count ``n`` and its ``class``."""
    counts = stored(training.mapInArrow(_tallied(_count_words, lambda k: {"word": k.view(np.int64)}), "word long, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "words")
    numbered = _held(counts, None, CLUSTERED_WORDS)
    pairs = training.mapInArrow(_count_pairs(numbered), "first int, second int, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))
    class_of, matrix = _cluster(stored(pairs, "pairs"))
    clustered = Vocabulary(numbered.keys, numbered.counts, class_of[numbered.symbols])
    around = (training.mapInArrow(_surroundings(clustered), "word long, around int, n long")
              .groupBy("word", "around").agg(F.sum("n").alias("n"))
              .groupBy("word").agg(F.collect_list(F.struct("around", "n")).alias("e"))
              .select("word", F.col("e.around").alias("around"), F.col("e.n").alias("n_around")))
    joined = around.mapInArrow(_join_classes(matrix), "word long, class int")
    moved = training.sparkSession.createDataFrame(
        pa.table({"word": clustered.keys.view(np.int64), "class": clustered.symbols.astype(np.int32)}))
    return stored(counts.join(joined.unionByName(moved), "word"), "classes")


def _transitions(held: Vocabulary):
    """How often each class follows each context, for words that tasks hold; others go by their hash."""
    def keys(run: TextRun) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = run.words()
        hashes = words.hashes()
        chain = _with_boundaries(held.symbols_of(hashes, OTHER), words.text_offsets, BOUNDARY)
        own = np.insert(hashes, words.text_offsets[1:], 0)
        return chain[:-1], chain[1:], own

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((CONTEXTS, CONTEXTS), dtype=np.int64)
        for batch in batches:
            for run in text_runs(batch.column("text"), 1 << 22):
                before, follower, own = keys(run)
                total += np.bincount(before * CONTEXTS + follower, minlength=total.size).reshape(total.shape)
                rare = follower == OTHER
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[rare].view(np.int64)), pa.array(before[rare].astype(np.int32)), pa.nulls(np.count_nonzero(rare), pa.int32()),
                     pa.array(np.ones(np.count_nonzero(rare), dtype=np.int64))], ["word", "before", "follower", "n"])
        total[:, OTHER] = 0
        before, follower = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(before), pa.int64()), pa.array(before.astype(np.int32)),
             pa.array(np.where(follower == BOUNDARY, END, follower).astype(np.int32)), pa.array(total[before, follower])],
            ["word", "before", "follower", "n"])

    return count


@dataclass
class ClassModel:
    """What scoring needs besides the words: totals, transitions and sizes of classes."""

    held: Vocabulary
    tokens: int
    distinct: int
    documents: int
    #: log10 probability of each follower (classes, then the end) in each context.
    transitions: np.ndarray
    #: Tokens and distinct words of every class, plus one place for all unseen words.
    class_sizes: np.ndarray

    def unseen(self) -> np.ndarray:
        """log10 probability of an unseen word in each context."""
        return np.log10((10 ** self.transitions[:, :CLASSES]) @ (1 / self.class_sizes))


def fit_class_model(training: DataFrame, words: DataFrame) -> ClassModel:
    """Count transitions between the classes of :func:`word_classes`."""
    held = _held(words, "class", FREQUENT_WORDS)
    steps = stored(training.mapInArrow(_transitions(held), "word long, before int, follower int, n long")
                   .groupBy("word", "before", "follower").agg(F.sum("n").alias("n")), "steps")
    known = steps.where("word is null").select("before", "follower", "n")
    looked_up = steps.where("word is not null").join(words.select("word", "class"), "word").select("before", F.col("class").alias("follower"), "n")
    matrix = _matrix_of(known.unionByName(looked_up).select((F.col("before") * (CLASSES + 1) + F.col("follower")).alias("cell"), "n"), CLASSES + 1)
    sizes, tokens, distinct = np.ones(CLASSES), 0, 0
    for row in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[row["class"]] += row["n"] + row["words"]
        tokens, distinct = tokens + row["n"], distinct + row["words"]
    documents = training.count()
    return ClassModel(held, tokens + documents, distinct + (documents > 0), documents, np.log10(transition_probabilities(matrix)), sizes)


def _score(model: ClassModel):
    """Score texts but for words that the task does not hold, which are returned with their contexts."""
    base_scale = np.log10(model.tokens + model.distinct + 1)
    end_base = np.log10(model.documents + 1) - base_scale
    emission = np.log10(model.held.counts + 1) - np.log10(model.class_sizes[model.held.symbols])
    known_base = np.log10(model.held.counts + 1) - base_scale

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: dict[str, list] = {name: [] for name in ("n_tokens", "n_known", "base", "score")}
            rare, contexts = [], []
            for run in text_runs(batch.column("text")):
                words = run.words()
                keys, offsets = words.hashes(), words.text_offsets
                at, there = model.held.find(keys)
                chain = _with_boundaries(model.held.symbols_of(keys, OTHER), offsets, BOUNDARY)
                before = np.delete(chain[:-1], offsets[1:] + np.arange(len(run)))
                ends = chain[offsets[1:] + np.arange(len(run))]
                own = np.zeros(len(keys))
                own[there] = model.transitions[before[there], model.held.symbols[at[there]]] + emission[at[there]]
                base = np.full(len(keys), -base_scale)
                base[there] = known_base[at[there]]
                known, base_sum, own_sum = (s[offsets[1:]] - s[offsets[:-1]] for s in (np.concatenate([[0], np.cumsum(x)]) for x in (there, base, own)))
                parts["n_tokens"].append(np.diff(offsets) + 1)
                parts["n_known"].append(known + (model.documents > 0))
                parts["base"].append(base_sum + end_base)
                parts["score"].append(own_sum + model.transitions[ends, END])
                cuts = np.concatenate([[0], np.cumsum(~there)])[offsets]
                missing, context = keys[~there].view(np.int64), before[~there].astype(np.int32)
                rare.extend(missing[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
                contexts.extend(context[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))
            joined = {k: np.concatenate(v) if v else np.zeros(0) for k, v in parts.items()}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(joined["n_tokens"].astype(np.int64)),
                 pa.array(joined["n_known"].astype(np.int64)), pa.array(joined["base"]), pa.array(joined["score"]),
                 pa.array(rare, pa.list_(pa.int64())), pa.array(contexts, pa.list_(pa.int32()))],
                ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rare", "contexts"])

    return score


def _score_joined(model: ClassModel):
    """Score the words that were looked up; those without a class are unseen."""
    unseen, scale = model.unseen(), np.log10(model.class_sizes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context = batch.column("context").to_numpy()
            n, own = (batch.column(c).fill_null(0).to_numpy() for c in ("n", "class"))
            values = np.where(n > 0, model.transitions[context, own] + np.log10(n + 1) - scale[own], unseen[context])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array((n > 0).astype(np.int64)), pa.array(np.log10(n + 1)), pa.array(values)],
                ["row", "found", "base", "score"])

    return score


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Learn a class bigram model from some documents and score all of them.

    ``documents`` needs ``doc_id`` and ``text``; the condition ``held_out`` marks
    rows that are scored but not learned from (null: learned from). Tokens are
    words (runs of non-white-space, A-Z lower-cased) and one end per document; a
    null or empty text is the end alone. An empty table gives no rows.

    Returns one row per input row: ``doc_id, held_out, n_tokens, n_known`` (tokens
    that training holds), ``train_tokens, base_score`` (log10 probability under
    single-token counts smoothed by one) and ``score`` (log10 probability under
    the class model). ``10 ** (-score / n_tokens)`` is the perplexity.

    All training words are counted and have a class. Tasks hold at most
    :data:`FREQUENT_WORDS` of them; all others are joined by word. As the context
    of the next token, words that tasks do not hold count as one class.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("text").cast("string").alias("text"))
    training = texts.where(~F.col("held_out")).select("text")
    words = word_classes(training)
    model = fit_class_model(training, words)
    scored = stored(
        texts.mapInArrow(_score(model), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                         "score double, rare array<long>, contexts array<int>").withColumn("row", F.monotonically_increasing_id()), "scores")
    rare = (scored.select("row", F.inline(F.arrays_zip("rare", "contexts"))).toDF("row", "word", "context")
            .join(words, "word", "left").select("row", "context", "n", "class")
            .mapInArrow(_score_joined(model), "row long, found long, base double, score double")
            .groupBy("row").agg(*[F.sum(c).alias(f"rare_{c}") for c in ("found", "base", "score")]))

    def total(name: str, more: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{more}", F.lit(0))

    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", total("n_known", "found").alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        total("base_score", "base").alias("base_score"), total("score", "score").alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and base scores of all documents; every seventh, by a checksum of its id, is held out."""
    return score_documents(read_table(spark, data_dir, "documents"),
                           F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)
