"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A signature holds :data:`SLOTS` MinHash values cut to 16 bits. Two documents of
similarity s differ in a share 1 - s of their slots, so similar documents have
signatures at a small Hamming distance. The join finds *all* signature pairs
within :data:`MAX_DISTANCE` slots: the slots are cut into :data:`CHUNKS` chunks,
and by the pigeonhole principle some chunk of such a pair has at most
``MAX_DISTANCE // CHUNKS`` = 1 differing slots. Every chunk is therefore indexed
once for each slot left out, and a pair meets under an equal key. At the lowest
similarity allowed, 0.80, a pair lies beyond that distance with a chance of about 4
in a million. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored
from tallyframe.llm.text_arrays import mix, shingle_hashes, text_runs
from tallyframe.operators.components import connected_components
from tallyframe.operators.lookup import with_key_values
from tallyframe.sources.tables import read_table

SHINGLE_WORDS = 5
CHUNKS = 20
CHUNK_SLOTS = 5
SLOTS = CHUNKS * CHUNK_SLOTS
MAX_DISTANCE = 2 * CHUNKS - 1

#: Most documents and shingles that one comparison task holds from each side.
BLOCK_DOCUMENTS = 1000
BLOCK_SHINGLES = 4_000_000

_SEEDS = mix(np.arange(1, SLOTS + 1, dtype=np.uint64) * np.uint64(0x51ED270B9F6A3C25)) | np.uint64(1)


def _shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for run in text_runs(column):
        words = run.words()
        shingles, offsets = shingle_hashes(words.hashes(), words.text_offsets, SHINGLE_WORDS)
        for i in range(len(run)):
            yield np.unique(shingles[offsets[i] : offsets[i + 1]])


def _set_key(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that identify a set of shingles."""
    with np.errstate(over="ignore"):
        return (int(np.sum(mix(shingles)).astype(np.int64)),
                int(np.sum(mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5))).astype(np.int64)))


def _signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of SLOTS 16-bit values per non-empty set."""
    out = np.empty((len(offsets), SLOTS), dtype=np.uint16)
    for k, seed in enumerate(_SEEDS):
        ranked = shingles * seed
        ranked ^= ranked >> np.uint64(32)
        ranked *= np.uint64(0x94D049BB133111EB)
        out[:, k] = (np.minimum.reduceat(ranked, offsets) >> np.uint64(24)).astype(np.uint16)
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """row, doc_id, text -> row, doc_id, n_shingles, set key, signature (null without shingles)."""
    for batch in batches:
        sets, counts, keys, signatures = [], [], [], []

        def flush() -> None:
            full = [s for s in sets if len(s)]
            rows = iter(())
            if full:
                offsets = np.cumsum([0] + [len(s) for s in full[:-1]])
                rows = iter(_signatures(np.concatenate(full), offsets))
            signatures.extend(next(rows).tobytes() if len(s) else None for s in sets)
            sets.clear()

        held = 0
        for shingles in _shingle_sets(batch.column("text")):
            counts.append(len(shingles))
            keys.append(_set_key(shingles))
            sets.append(shingles)
            held += len(shingles)
            if held > 500_000:
                flush()
                held = 0
        flush()
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array([k[0] for k in keys], pa.int64()),
             pa.array([k[1] for k in keys], pa.int64()), pa.array(signatures, pa.binary())],
            ["row", "doc_id", "n_shingles", "key_1", "key_2", "signature"])


def _index_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node, signature -> one row (key, node) per chunk and slot left out."""
    for batch in batches:
        nodes = batch.column("node").to_numpy()
        slots = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
        slots = slots.reshape(len(nodes), CHUNKS, CHUNK_SLOTS).astype(np.uint64)
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_SLOTS):
                key = np.zeros(len(nodes), dtype=np.uint64)
                for slot in range(CHUNK_SLOTS):
                    if slot != left_out:
                        key = (key << np.uint64(16)) | slots[:, chunk, slot]
                key = mix(key ^ mix(np.full(1, chunk * CHUNK_SLOTS + left_out + 1, dtype=np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(nodes)], ["key", "node"])


def _stacked(column: pa.Array) -> np.ndarray:
    """Signatures as rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(len(column), SLOTS)


def _close(table: pa.Table) -> pa.Table:
    """The nodes of two blocks that have a partner within the signature distance in the other one."""
    own = table.column("own").to_numpy()
    within = table.column("block")[0] == table.column("other")[0]
    signatures = _stacked(table.column("signature"))
    close = np.zeros(len(own), dtype=bool)
    for i in range(len(own) - 1):
        near = np.count_nonzero(signatures[i + 1 :] != signatures[i], axis=1) <= MAX_DISTANCE
        if not within:
            near &= own[i + 1 :] != own[i]
        close[i] |= near.any()
        close[i + 1 :] |= near
    return table.select(["component", "block", "other", "own", "node"]).filter(pa.array(close))


def _linked(threshold: int):
    """Compare the sets of two blocks and return links that span the components found."""

    def compare(table: pa.Table) -> pa.Table:
        left_block, right_block = table.column("block")[0].as_py(), table.column("other")[0].as_py()
        sets = list(_shingle_sets(table.column("text")))
        nodes, own = table.column("node").to_numpy(), table.column("own").to_numpy()
        signatures = _stacked(table.column("signature"))
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        links: list[tuple[int, int]] = []
        if len(nodes) > 1:
            vocabulary, words = np.unique(np.concatenate(sets), return_inverse=True)
            starts = np.concatenate([[0], np.cumsum(sizes)])
            present = np.zeros(len(vocabulary), dtype=bool)
            group = np.arange(len(nodes))
            for i in range(len(nodes) - 1):
                others = np.arange(i + 1, len(nodes))
                open_pairs = group[others] != group[i]
                if left_block != right_block:
                    open_pairs &= own[others] != own[i]
                small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
                open_pairs &= 100 * small >= threshold * large
                others = others[open_pairs]
                if not len(others):
                    continue
                others = others[(signatures[others] != signatures[i]).sum(axis=1) <= MAX_DISTANCE]
                if not len(others):
                    continue
                mine = words[starts[i] : starts[i + 1]]
                present[mine] = True
                shared = np.array([np.count_nonzero(present[words[starts[j] : starts[j + 1]]]) for j in others])
                present[mine] = False
                for j in others[100 * shared >= threshold * (sizes[i] + sizes[others] - shared)]:
                    if group[j] != group[i]:
                        links.append((int(nodes[i]), int(nodes[j])))
                        group[group == group[j]] = group[i]
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()),
                         "b": pa.array([x[1] for x in links], pa.int64())})

    return compare


def _grouped(numbered: DataFrame, row: str, similarity_percent: int) -> DataFrame:
    """row, doc_id, n_shingles, component_id and is_first (exactly one row of each group) of numbered documents."""
    if not 80 <= similarity_percent <= 100:
        raise ValueError("the signature distance guarantees similarities of 80 to 100 percent")
    texts = numbered.select(F.col(row).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = stored(texts.mapInArrow(
        _describe, "row long, doc_id long, n_shingles long, key_1 long, key_2 long, signature binary"), "signatures")
    full = described.where("n_shingles > 0")
    # Documents with an id come first, then the smallest id, then one of its rows.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    nodes = full.groupBy("key_1", "key_2").agg(F.min("row").alias("node"), F.min(place).alias("first"))
    signed = stored(nodes.join(full.select(F.col("row").alias("node"), "signature", "n_shingles"), "node"), "nodes")

    keys = signed.select("node", "signature").mapInArrow(_index_keys, "key long, node long")
    shared = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub != last")
    chains = connected_components(keys.join(shared.select("key", "hub"), "key"), "node", "hub")

    sized = chains.join(signed.select("node", "signature", "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = stored(sized.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")), "members")
    # In a chain of many blocks, signatures are compared first, and only nodes near to another one go on with their text.
    met = members.where("blocks > 1").withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("own", "partner").alias("block"), F.greatest("own", "partner").alias("other"), "own", "node", "signature")
    place_schema = "component long, block int, other int, own int, node long"
    close = met.groupBy("component", "block", "other").applyInArrow(_close, place_schema)
    alone = members.where("blocks = 1").select("component", F.lit(0).alias("block"), F.lit(0).alias("other"), "own", "node")
    pairs = (alone.unionByName(close).join(signed.select("node", "signature"), "node")
             .join(texts.select(F.col("row").alias("node"), "text"), "node"))
    links = pairs.groupBy("component", "block", "other").applyInArrow(_linked(similarity_percent), "a long, b long")
    joined = connected_components(links)

    labelled = signed.select("node", "key_1", "key_2", "first").join(joined, "node", "left")
    labelled = stored(labelled.withColumn("root", F.coalesce("component", "node")), "labelled")
    first = labelled.groupBy("root").agg(F.min("first").alias("first"), F.count("*").alias("nodes"))
    classes = with_key_values(labelled.drop("first"), first, "root", "nodes").select("key_1", "key_2", "first")
    with_class = full.join(classes, ["key_1", "key_2"]).select(
        "row", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), (F.col("row") == F.col("first.row")).alias("is_first"))
    return with_class.unionByName(described.where("n_shingles = 0").select(
        "row", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(True).alias("is_first")))


def near_duplicates(documents: DataFrame, similarity_percent: int = 85) -> DataFrame:
    """Group documents whose five-word shingle sets are at least this similar.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored. Words are runs of non-white-space with A-Z lower-cased. Two
    documents are linked when the Jaccard similarity of their shingle sets is at
    least ``similarity_percent`` (80 to 100) in a hundred. A document with fewer
    than five words has its whole word sequence as its only shingle; one without
    words (or a null text) has none and is linked with nothing.

    Returns one row per input row: ``doc_id, n_shingles, component_id`` (the
    smallest document id reachable over links) and ``kept`` (whether that is the
    row's own id). Repeated rows give repeated results; a row with a null id and
    no links keeps a null component and is kept. An empty table gives no rows.

    Equal sets are collapsed first, so a mass of exact copies is one node. Index
    keys are aggregated before they are joined, and only chains of nodes that
    share a key are compared, in blocks of bounded size; links inside a
    component that is already joined are not emitted.
    """
    numbered = stored(documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()), "numbered")
    return _grouped(numbered, "row", similarity_percent).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(documents: DataFrame, similarity_percent: int = 85) -> DataFrame:
    """One document of every group of :func:`near_duplicates`, with all its columns.

    The one with the smallest id stays; of several rows with that id, one. A
    document without an id stays only if none of its group has one. Documents
    without words all stay.
    """
    row = "row"
    while row in documents.columns:
        row += "_"
    numbered = stored(documents.withColumn(row, F.monotonically_increasing_id()), "numbered")
    first = _grouped(numbered, row, similarity_percent).where("is_first").select(F.col("row").alias(row))
    return numbered.join(first, row, "left_semi").select(documents.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents at a similarity of 0.85."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
