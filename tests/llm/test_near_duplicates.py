from __future__ import annotations

import random
import re

from corpus_pipeline import drop_near_duplicates
from tallyframe.llm import near_duplicates as module
from tallyframe.llm.near_duplicates import near_duplicates, without_near_duplicates
from tests.llm.helpers import ODD_ROWS, documents, random_text


def expected_groups(rows, percent=85):
    sets = []
    for _, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    least = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in set(group)}
    return sorted(((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows))), key=str)


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    rows = list(ODD_ROWS)
    for family in range(12):
        words = random_text(rng, 150).split()
        for copy in range(6):
            changed = words[:]
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = "changed"
            rows.append((100 + 10 * family + copy, " ".join(changed)))
    got = near_duplicates(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == expected_groups(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_no_documents(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_chains_over_several_blocks(spark, monkeypatch):
    # Made up: each text differs from the one before in a word, and all share a template with unrelated ones.
    monkeypatch.setattr(module, "BLOCK_DOCUMENTS", 7)
    rng = random.Random(17)
    words, rows = random_text(rng, 120, 5000).split(), []
    for i in range(40):
        words[rng.randrange(120)] = f"new{i}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, " ".join(words[:60]) + " " + random_text(rng, 60, 5000)) for i in range(30)]
    got = near_duplicates(documents(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == expected_groups(rows)


def test_rows_without_an_id_are_kept_apart(spark):
    rows = [(None, f"text {i // 2} has these very own words {i // 2}") for i in range(3000)]
    assert without_near_duplicates(documents(spark, rows)).count() == 1500


def test_corpus_stage_drops_copies_from_a_similarity_of_80_percent(spark):
    words = [f"w{i}" for i in range(200)]
    changed = ["changed" if i in (20, 60, 100, 140) else w for i, w in enumerate(words)]  # similarity 0.815
    other = ["changed" if i % 30 == 20 else w for i, w in enumerate(words)]  # 0.70 and less
    rows = [(1, " ".join(words)), (2, " ".join(changed)), (3, " ".join(other))]
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, documents(spark, rows), "").collect()) == [1, 3]


def test_corpus_stage_keeps_different_texts_under_one_id(spark):
    rows = [(1, "one text of some words"), (1, "one text of some words"), (1, "quite another text that shares the id")]
    got = drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted(r.text for r in got) == sorted({text for _, text in rows})
