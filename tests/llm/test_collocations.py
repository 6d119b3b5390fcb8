"""Collocations against plain counting on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyframe.llm.collocations import collocations
from tests.llm.helpers import ODD_ROWS

SCHEMA = "doc_id long, text string, lang string, n int, phrase string"


def _expected(rows, top, least=10):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        totals[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in found.items():
            if any(100 * b >= 50 * a for q, b in found.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        ranked = sorted(ranked)[:top]
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 9])
def test_equals_plain_counting(spark, bits):
    rng = random.Random(21)
    rows = [(i, text, "en") for i, text in ODD_ROWS] + [(50, "É é. É é", None), (51, "x y " * 30, None), (52, "x y, " * 30, "und")]
    for i in range(250):
        words = [rng.choice(["New York", "hot dog stand", "a", "b\tc", "ü", "the", f"w{rng.randrange(40)}"]) for _ in range(rng.randrange(60))]
        rows.append((100 + i, "".join(w + rng.choice([" ", " ", "  ", ". ", "\n"]) for w in words), rng.choice(["en", "en", "en", "de", None])))
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(5)
    for top in (2000, 7):
        got = sorted(map(tuple, collocations(table, top=top, fingerprint_bits=bits).collect()))
        assert got == _expected(rows, top)
    assert len(got) > 10


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
