"""Benchmark passages against a search for every window, on made-up words."""

from __future__ import annotations

import random
import re

from tallyframe.llm.benchmark_overlap import WINDOW, benchmark_overlap
from tests.llm.helpers import ODD_ROWS, documents, random_text

ITEMS = "item_id long, text string, word string"


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items):
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        own = _words(item)
        width = min(WINDOW, len(own))
        windows = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if own else set()
        starts = [i for i in range(len(words) - width + 1) if tuple(words[i : i + width]) in windows] if own else []
        hit |= {i + k for i in starts for k in range(width)}
        found |= {str(item_id)} if starts and item_id is not None else set()
    return len(words), len(hit), sorted(found)


def test_equals_a_search_for_every_window(spark):
    rng = random.Random(12)
    items = [(i, random_text(rng, rng.randrange(10, 40))) for i in range(30)]
    items += [(30, items[3][1]), (31, "w1 W2"), (32, "short item of six words here"), (33, None), (34, " - "), (None, random_text(rng, 12)),
              (36, "same " * 15), (37, " ".join(items[4][1].split()[:10]))]
    rows = list(ODD_ROWS) + [(90, "same " * 40), (91, "w1, w2! w1"), (92, items[5][1].upper())]
    for i in range(150):
        part = (rng.choice(items)[1] or "").split()
        cut = sorted((rng.randrange(len(part) + 1), rng.randrange(len(part) + 1)))
        rows.append((100 + i, " ".join([random_text(rng, rng.randrange(20)), *part[cut[0] : cut[1]], random_text(rng, rng.randrange(20))])))
    got = benchmark_overlap(documents(spark, rows), spark.createDataFrame([(*i, "x") for i in items], ITEMS)).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, list(r.item_ids)) for r in got) == sorted(
        (str(i), *_expected(text, items)) for i, text in rows)
    assert sum(r.n_hit > 0 for r in got) > 30


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, random_text(random.Random(1), 20), "x")], ITEMS)
    assert benchmark_overlap(documents(spark, []), items).count() == 0
    got = benchmark_overlap(documents(spark, ODD_ROWS), items.limit(0)).collect()
    assert len(got) == len(ODD_ROWS) and not any(r.n_hit or r.item_ids for r in got)
