from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyframe.llm import repeated_text
from tallyframe.llm.repeated_text import remove_repeated_text
from tests.llm.helpers import ODD_ROWS, documents, random_text


def expected(rows):
    out = []
    for doc, text in rows:
        data, later = (text or "").encode(), float("inf") if doc is None else doc
        held = {o[i : i + 50] for other, t in rows if (float("inf") if other is None else other) < later
                for o in [(t or "").encode()] for i in range(len(o) - 49)}
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if data[i : i + 50] in held:
                gone[i : i + 50] = b"\1" * 50
        spans = sum(1 for i in range(len(gone)) if gone[i] and not (i and gone[i - 1]))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard_bytes, sorted_suffixes", [(8_000_000, 1 << 17), (3000, 500)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, shard_bytes, sorted_suffixes):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(repeated_text, "SORTED_SUFFIXES", sorted_suffixes)
    rng = random.Random(5)
    shared = [random_text(rng, 20) for _ in range(4)] + ["é" * 60, "x" * 200]
    rows = [r for r in ODD_ROWS if r[0] != 8] + [(9, "word " * 40), (10, "word " * 50)]
    rows += [(20 + i, f"{random_text(rng, 15)} {rng.choice(shared)}{rng.choice(shared)} {random_text(rng, 9)}") for i in range(40)]
    got = remove_repeated_text(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == expected(rows)


def test_whole_characters_leave_valid_text(spark):
    rows = [(1, "é" * 40), (2, "aé" + "é" * 40 + "日本")]
    for row in remove_repeated_text(documents(spark, rows), whole_characters=True).collect():
        assert bytes(row.kept).decode() == ("é" * 40 if row.doc_id == 1 else "a日本")


def test_no_documents(spark):
    assert remove_repeated_text(documents(spark, [])).count() == 0


def test_ends_of_a_common_line_are_dealt_to_many_tasks(monkeypatch):
    monkeypatch.setattr(repeated_text, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(repeated_text, "MOST_STRETCHES", 60)
    rng, shards = random.Random(6), 3
    line = "this line of more than fifty bytes stands in every document of the table"
    rows = [(i, f"{random_text(rng, 12)} {line} {random_text(rng, 12)}") for i in range(200)]

    def grouped(tables, key):
        table = pa.concat_tables(tables)
        return {k: table.filter(pc.equal(table.column(key), k)) for k in sorted(set(table.column(key).to_pylist()))}

    docs = grouped([pa.table({"doc_id": [i], "text": [t], "_order_id": [i], "_shard": [i % shards]}) for i, t in rows], "_shard")
    marks = grouped([repeated_text._marks(shards)(d) for d in docs.values()], "bucket")
    shared = grouped([repeated_text._shared_marks(m) for m in marks.values()], "shard")
    sent = grouped([repeated_text._stretches(shards)(d, shared[k]) for k, d in docs.items()], "bucket")
    # Stretches of a task; window sizes take four bytes each.
    assert max(sum(map(len, s.column("windows").to_pylist())) // 4 for s in sent.values()) < 250
    holders = grouped([repeated_text._first_holders(s) for s in sent.values()], "shard")
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
    cut = [repeated_text._cut(shards, names, False)(d, pa.concat_tables([shared[k], holders[k]])) for k, d in docs.items()]
    assert sorted((tuple(r.values()) for r in pa.concat_tables(cut).to_pylist()), key=str) == expected(rows)
