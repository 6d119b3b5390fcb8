"""The class model step by step against plain arithmetic on made-up words."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import class_model
from tallyframe.llm.class_model import BOUNDARY, CLASSES, CONTEXTS, END, OTHER, best_classes, fit_class_model, score_documents, word_classes
from tallyframe.llm.text_arrays import text_runs
from tests.llm.helpers import documents


def _hash(word):
    return int(next(text_runs(pa.array([word]))).words().hashes().view(np.int64)[0])


def _texts():
    # Words of kind a are always followed by one of kind b, those by one of kind c.
    rng = random.Random(14)
    return [(i, " ".join(f"{'abc'[k % 3]}{min(rng.randrange(60), rng.randrange(60))}" for k in range(rng.randrange(30)))) for i in range(400)]


def test_exchange_step_finds_the_likeliest_class():
    rng = np.random.default_rng(1)
    matrix = rng.integers(0, 50, (CONTEXTS, CONTEXTS)).astype(float)
    before, after = rng.integers(0, 3, (2, 5, CONTEXTS)).astype(float)
    overall = (matrix.sum(axis=0) + 1) / (matrix.sum() + CONTEXTS)
    for word, found in enumerate(best_classes(before, after, matrix)):
        def gain(own, word=word):
            chance = [[np.log((matrix[x, y] + 20 * overall[y]) / (matrix[x].sum() + 20)) for y in range(CONTEXTS)] for x in range(CONTEXTS)]
            return (sum(before[word, x] * (chance[x][own] - np.log(matrix[:, own].sum() + 1)) for x in range(CONTEXTS))
                    + sum(after[word, y] * chance[own][y] for y in range(CONTEXTS)))
        assert gain(found) == pytest.approx(max(map(gain, range(CLASSES))))


@pytest.mark.parametrize("held", [262_144, 40])
def test_every_word_has_a_class_and_scores_add_up(spark, monkeypatch, held):
    monkeypatch.setattr(class_model, "CLUSTERED_WORDS", 60)
    monkeypatch.setattr(class_model, "FREQUENT_WORDS", held)
    rows = _texts()
    training = documents(spark, rows).select("text")
    words = word_classes(training)
    known = {r["word"]: (r["n"], r["class"]) for r in words.collect()}
    spelled = {w: _hash(w) for _, text in rows for w in text.split()}
    assert set(known) == set(spelled.values())
    model = fit_class_model(training, words)
    in_tasks = set(model.held.keys.view(np.int64).tolist())
    # Words of one kind share contexts, so few classes hold words of two kinds.
    kinds = {}
    for word, key in spelled.items():
        kinds.setdefault(known[key][1], []).append(word[0])
    assert sum(max(map(k.count, "abc")) for k in kinds.values()) > 0.85 * len(spelled)
    # All words, an unseen one and the end make up one in every context.
    for context in range(CONTEXTS):
        emitted = sum(10 ** model.transitions[context, own] * (n + 1) / model.class_sizes[own] for n, own in known.values())
        assert emitted + 10 ** model.unseen()[context] + 10 ** model.transitions[context, END] == pytest.approx(1)

    rows = rows + [(1000, "a1 never b2 B3"), (1001, None), (1002, "never seen")]
    got = {r["doc_id"]: r["score"] for r in score_documents(documents(spark, rows), F.col("doc_id") >= 1000).collect()}
    for doc_id, text in rows:
        score, context = 0.0, BOUNDARY
        for word in re.findall(r"\S+", (text or "").lower()):
            key = spelled.get(word)
            n, own = known.get(key, (0, None))
            score += model.transitions[context, own] + np.log10((n + 1) / model.class_sizes[own]) if n else model.unseen()[context]
            context = own if key in in_tasks else OTHER
        assert got[doc_id] == pytest.approx(score + model.transitions[context, END])
