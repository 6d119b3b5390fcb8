from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyframe.llm.curve_packing import hilbert_index, pack_along_curve
from tallyframe.llm.sequence_packing import best_fit_decreasing, pack_sequences
from tests.llm.helpers import ODD_ROWS, documents, random_text

ROWS = [*ODD_ROWS, (9, "A <|endoftext|> inside, and <|ENDOFTEXT|> too; it's 3.5!"), (10, random_text(random.Random(1), 9000))]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return sorted([i is None, i or 0, *tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in ROWS)


def test_curve_packing_is_lossless_and_gapless(spark, tokenizer_file):
    pieces = [r.asDict() for r in pack_along_curve(documents(spark, ROWS), tokenizer_file).collect()]
    pieces.sort(key=lambda p: (p["sequence_id"], p["offset"]))
    at, texts = 0, []
    for piece in pieces:
        assert piece["sequence_id"] * 4096 + piece["offset"] == at
        at += piece["length"]
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        assert len(ids) == piece["length"]
        if piece["start"] == 0:
            texts.append([piece["doc_id"] is None, piece["doc_id"] or 0])
        texts[-1].extend(ids)
    assert sorted(texts) == expected_ids(tokenizer_file)


def test_packed_matrices_are_lossless(spark, tokenizer_file):
    texts, parts = [], []
    for row in pack_sequences(documents(spark, ROWS), tokenizer_file, 512).collect():
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4")
        assert len(ids) == len(positions) == 512
        for doc, start, a, b in zip(row.doc_ids, row.starts, row.cumulative_lengths, row.cumulative_lengths[1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.append((doc is None, doc or 0, start, ids[a:b].tolist()))
        assert not ids[row.cumulative_lengths[-1]:].any()
    # The two rows with id 1 are equal, so their pieces may be told apart in any order.
    for absent, doc, start, ids in sorted(parts):
        if start == 0:
            texts.append([absent, doc])
        texts[-1].extend(ids)
    assert sorted(texts) == expected_ids(tokenizer_file)


def test_best_fit_takes_the_fullest_sequence():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 101, 500)
    rooms = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [r for r in rooms if r >= length]
        rooms.append((rooms.pop(rooms.index(min(fitting))) if fitting else 100) - length)
    packed = best_fit_decreasing(lengths, 100)
    assert sorted(i for items in packed for i in items) == list(range(500))
    assert sorted(100 - int(lengths[items].sum()) for items in packed) == sorted(rooms)


def test_hilbert_neighbours_touch():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    index = hilbert_index(points, 3)
    assert sorted(index.tolist()) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_no_documents(spark, tokenizer_file):
    assert pack_along_curve(documents(spark, []), tokenizer_file).count() == 0
    assert pack_sequences(documents(spark, []), tokenizer_file).count() == 0
