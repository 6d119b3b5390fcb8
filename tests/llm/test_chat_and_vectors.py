from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from tallyframe.llm.chat_format import escape, format_conversations, read_back, unescape
from tallyframe.llm.nearest_vectors import cells_for, nearest_vectors

# Made up for the test: turns that hold control strings, nulls and odd roles.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno <\\| \\"), (2, 1, "assistant", "second"),
    (2, 0, "assistant", "first"), (3, None, None, None), (3, 0, "user", ""), (None, 0, "od\\d\nrole", "x"),
    (4, 0, "user", "same"), (4, 0, "user", "same"),
]


def test_conversations_round_trip(spark):
    table = spark.createDataFrame([(*t, True) for t in TURNS], "conv_id long, turn long, role string, text string, loss boolean")
    got = {r.conv_id: r for r in read_back(format_conversations(table)).collect()}
    assert len(got) == 5
    for conv, row in got.items():
        turns = sorted(((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv))
        said = "".join(text for *_, role, text in turns if role == "assistant")
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for *_, r, t in turns).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert [c for c, r in got.items() if r.valid] == [1]
    assert read_back(format_conversations(table.limit(0))).count() == 0


def test_escape_hides_control_strings():
    for text in ("<|im_end|>", "<\\|", "<\\\\|<|", "<<||>", "plain \\ text"):
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_nearest_vectors_reach_the_true_ones(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 8))
    points[100:140] = points[100]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] * 8, 0), (903, [1.0, None] * 4, 0), (904, [1.0], 0),
           (None, [1.0] * 8, 0), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cell int")
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    found = {}
    for row in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append(row.vec_id)
    scores = points @ points.T
    shared = 0
    for query in range(0, 600, 20):
        scores[query, query] = -np.inf
        best = sorted(range(600), key=lambda i: (-round(scores[query, i], 9), i))[:20]
        assert len(found[query]) == 20 and query not in found[query]
        shared += len(set(best) & set(found[query]))
    assert len(found) == 30 and shared / 600 >= 0.9
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_cells_are_walked_by_summed_nearness():
    rng = np.random.default_rng(3)
    left, right = rng.normal(size=5), rng.normal(size=4)
    cells = cells_for(left, right, np.ones(20, dtype=int), 20)
    sums = [left[c // 4] + right[c % 4] for c in cells]
    assert len(set(cells)) == 20 and sums == sorted(sums, reverse=True)
