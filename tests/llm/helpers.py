"""Small document tables that the tests build."""

from __future__ import annotations

import random

#: Ids and texts with nulls, empty and white-space texts, repeated rows and equal texts.
ODD_ROWS = [
    (1, "one two three four five six seven"), (1, "one two three four five six seven"), (2, None), (3, ""), (4, " \t\n "),
    (5, "single"), (None, "a text without an id"), (6, "ONE two three four five six seven"), (7, "naïve café 日本 text. 😀"),
    (8, "word " * 30000),
]

SCHEMA = "doc_id long, text string, lang string, kept string, row int, word string"


def documents(spark, rows):
    """A document table that also has columns named like those of results and steps."""
    return spark.createDataFrame([(i, t, "en", "x", 1, "y") for i, t in rows], SCHEMA)


def random_text(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
