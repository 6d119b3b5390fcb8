from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tallyframe.llm.byte_bpe import SPLIT_PATTERN, decode_ids, encode_texts, read_ranks
from tallyframe.llm.class_model import score_documents
from tallyframe.llm.license_scan import LICENSE_TEMPLATES, scan_licenses
from tallyframe.llm.near_duplicates import near_duplicates
from tallyframe.llm.quality_rules import COMMON_WORDS, judge_quality
from tests.llm.helpers import ODD_ROWS, documents, random_text


def test_byte_codec_equals_merging_by_rank(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})
    rng = random.Random(4)
    rows = [*ODD_ROWS, *((50 + i, "".join(rng.choices(" \n\t\x85\x1caé'sdll9٣日😀.!", k=30))) for i in range(300))]
    for row in decode_ids(encode_texts(documents(spark, rows), path), path).collect():
        assert row.ids == own.encode_ordinary(row.text)
        assert bytes(row.decoded).decode() == row.text
    assert encode_texts(documents(spark, []), path).count() == 0


def test_quality_measures_equal_brute_force(spark):
    rows = [*ODD_ROWS, (20, "a b c d e f g h i j a b c d e x\nsame line\nsame line\n\n# $ <x>"), (21, "\n".join(["one two three"] * 9)),
            (22, random_text(random.Random(1), 300))]
    got = judge_quality(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = row.document.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.base_failed and row.kept)
    assert judge_quality(documents(spark, [])).where("kept").count() == 0


def test_clean_text_is_kept_whatever_its_language(spark):
    # Made up: random words and characters; the long number is no real one.
    rng = random.Random(2)

    def chinese():
        return " ".join("".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(20)) for _ in range(12))

    def latin(words):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(words))

    rows = [(i, latin(80), "it") for i in range(270)] + [(300 + i, chinese(), "zh") for i in range(30)]
    rows += [(400, latin(30) + " 4913615156729033 4736962573099581", "it"), (401, chinese(), None), (402, chinese(), "ja")]
    rows += [(500 + i, " ".join(w + "&&&$$$" for w in latin(80).split()), lang) for i, lang in enumerate(("it", None))]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.document.doc_id: r for r in judge_quality(table).collect()}
    assert [i for i, r in got.items() if not r.kept] == [500, 501]
    assert 0 < got[402].character_distance < 0.3


def test_quality_distances_equal_brute_force(spark):
    # Made up: sentences of common and random words in three languages, one of which has two documents.
    rng = random.Random(5)
    rows = []
    for i in range(60):
        lang = ("en", "de-AT", "nl")[0 if i < 40 else 1 if i < 58 else 2]
        common = COMMON_WORDS[lang[:2]]
        text = " ".join(rng.choice(common) if rng.random() < 0.4 else random_text(rng, 1).upper() + rng.choice(",;#9") for _ in range(90))
        rows.append((i, text if i % 9 else text.split()[0], lang))

    def shares(counts):
        return np.array(counts) / max(1, sum(counts))

    def histograms(text, lang):
        sets = [re.findall(p, text) for p in ("[A-Z]", "[0-9]", "[#*$%&|<>]", r"[.,;:!?'\"()-]", r"\s")]
        words = Counter(text.split())
        known = [words[w] for w in COMMON_WORDS[lang]]
        return (shares([*map(len, sets), len(text) - sum(map(len, sets))]), shares([*known, words.total() - sum(known)]))

    def distance(p, q):
        m = (p + q) / 2
        return math.sqrt(sum(x * math.log2(x / y) for v in (p, q) for x, y in zip(v, m, strict=True) if x > 0) / 2)

    measured = {i: (lang[:2], *histograms(text, lang[:2])) for i, text, lang in rows}
    good = [measured[i] for i in measured if i % 9]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    for row in got:
        lang, *own = measured[row.document.doc_id]
        if row.document.doc_id % 9 == 0:
            assert row.base_failed and row.character_distance is None and row.word_distance is None
            continue
        for part, value, limit in ((0, row.character_distance, 0.32), (1, row.word_distance, 0.35)):
            alike = [m[part + 1] for m in good if m[0] == lang]
            usual = (sum(alike) + 20 * sum(m[part + 1] for m in good) / len(good)) / (len(alike) + 20)
            assert value == pytest.approx(distance(own[part], usual))
            assert value < limit or not row.kept
    assert any(r.kept for r in got)


def test_license_phrases_and_blocks(spark):
    notice = LICENSE_TEMPLATES["bsd"]
    rows = [*ODD_ROWS, (30, "The MIT License, and the mit license"), (31, f"intro {notice} outro"),
            (32, notice.replace("binary", "object")), (33, " ".join(notice.split()[:9])), (34, "mit"), (35, "license")]
    got = {r.doc_id: r for r in scan_licenses(documents(spark, rows)).collect()}
    assert [(p.label, p.word) for p in got[30].phrases] == [("mit", 1), ("mit", 5)]
    assert [(b.label, b.word, b.containment) for b in got[31].blocks] == [("bsd", 1, 1.0)]
    assert [b.label for b in got[32].blocks] == ["bsd"] and got[32].blocks[0].containment < 1
    assert all(not got[i].phrases and not got[i].blocks for i in (2, 3, 33, 34, 35))
    assert scan_licenses(documents(spark, [])).count() == 0


def test_notices_of_other_licenses_get_no_label(spark):
    # Made-up notices; the common words around them make the licence names the rarest words.
    other = ["Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0", "Licensed under the MIT License, Version 2.0",
             "This Source Code Form is subject to the terms of the Eclipse Public License"]
    right = {10: LICENSE_TEMPLATES["cc-by-nc"], 11: LICENSE_TEMPLATES["apache"], 12: LICENSE_TEMPLATES["mpl"]}
    rows = [*enumerate(other), *right.items(), *((20 + i, "licensed under the terms of by source code form") for i in range(20))]
    got = {r.doc_id: [b.label for b in r.blocks] for r in scan_licenses(documents(spark, rows)).collect()}
    assert {i: labels for i, labels in got.items() if labels} == {10: ["cc-by-nc"], 11: ["apache"], 12: ["mpl"]}


def test_long_words_that_power_sums_confuse_stay_apart(spark):
    # Two words of 1,024 letters whose power sums modulo 2^64 are equal for every base.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba")))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(documents(spark, rows).coalesce(1), path), path).collect()
    assert all(bytes(r.decoded).decode() == r.text for r in decoded)
    assert near_duplicates(documents(spark, rows)).where("kept").count() == 2


@pytest.fixture(scope="module")
def sentences():
    # Made up: two "languages" that never mix inside a document.
    rng = random.Random(8)
    return [*ODD_ROWS, *((100 + i, " ".join(f"{'ab'[i % 2]}{rng.randrange(60)}" for _ in range(80))) for i in range(300))]


def test_class_model_beats_single_tokens_on_held_out_text(spark, sentences):
    got = score_documents(documents(spark, sentences), F.col("doc_id") % 5 == 0).collect()
    assert len(got) == len(sentences)

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    counts = Counter(t for i, text in sentences if i is None or i % 5 for t in tokens(text))
    total = sum(counts.values())
    base = sorted(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens(text)) for _, text in sentences)
    assert sorted(r.base_score for r in got) == pytest.approx(base)
    assert sum(r.n_known for r in got) == sum(counts[t] > 0 for _, text in sentences for t in tokens(text))
    held = [r for r in got if r.held_out and r.doc_id >= 100]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)


def test_class_model_without_documents(spark):
    assert score_documents(documents(spark, []), F.lit(False)).count() == 0
