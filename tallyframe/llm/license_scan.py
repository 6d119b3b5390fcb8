"""Licence notices in documents by an exact set-similarity join with templates.

A text block matches a template when it holds at least a given share of the
template's distinct words. Template words are ordered by how often the whole
corpus uses them, rarest first. A matching block must hold one of the first few
of them (prefix filter), needs enough words (length filter), and enough template
words within the template's width (positional filter). Only what passes all
three is counted, so every matching block is found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.text_arrays import TextRun, Words, text_runs
from tallyframe.sources.tables import read_table

#: Labels and the wording of their notices.
LICENSE_TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files, to deal in the Software without restriction",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

#: Words of a notice that name the licence; a block without one of them is another licence's.
NAMING_WORDS = {"apache": "apache", "cc-by-nc": "nc", "gpl": "gnu general", "mpl": "mozilla"}

#: Phrases that name a licence by themselves.
LICENSE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

CONTAINMENT = 0.85

#: Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
_BYTES = np.arange(256)
SEPARATORS = ~((_BYTES >= 0x80) | ((_BYTES >= 0x30) & (_BYTES <= 0x39))
               | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)))


def _word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return Words(TextRun(0, data, np.array([0, len(data)])), SEPARATORS).hashes()


def _count_words(vocabulary: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            for run in text_runs(batch.column("text")):
                hashes = run.words(SEPARATORS).hashes()
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                total += np.bincount(place[vocabulary[place] == hashes], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(total)], ["word", "n"])

    return count


def template_word_counts(texts: DataFrame, templates: Mapping[str, str]) -> dict[int, int]:
    """How often all documents use each template word, by word hash.

    Tasks count their own rows; what reaches the driver is one number per
    template word.
    """
    vocabulary = np.unique(np.concatenate([_word_hashes(t) for t in templates.values()]))
    counted = texts.mapInArrow(_count_words(vocabulary), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row["word"] % (1 << 64): row["n"] for row in counted.collect()}


class _Template:
    """A template's words in corpus order, rarest first."""

    def __init__(self, label: str, text: str, counts: dict[int, int], containment: float, naming: str = ""):
        words = _word_hashes(text)
        self.label, self.width = label, len(words)
        order = sorted(set(words.tolist()), key=lambda w: (counts.get(w, 0), w))
        self.size = len(order)
        self.needed = max(1, math.ceil(containment * self.size - 1e-9))
        self.prefix = self.size - self.needed + 1
        ranked = sorted((word, rank) for rank, word in enumerate(order))
        self.sorted_words = np.array([w for w, _ in ranked], dtype=np.uint64)
        self.ranks = np.array([r for _, r in ranked])
        self.naming = {order.index(word) for word in _word_hashes(naming).tolist() if word in order}

    def blocks(self, hashes: np.ndarray, text_offsets: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Text number, first word, width and containment of every matching block of a run.

        Overlapping matches are reported once, as the fullest of them.
        """
        place = np.minimum(np.searchsorted(self.sorted_words, hashes), self.size - 1)
        at = np.flatnonzero(self.sorted_words[place] == hashes)
        if len(at) < self.needed:
            return
        ranks = self.ranks[place[at]]
        text = np.searchsorted(text_offsets, at, side="right") - 1
        last = self.needed - 1
        near = (at[last:] - at[: len(at) - last] < self.width) & (text[last:] == text[: len(at) - last])
        rare = np.concatenate([[0], np.cumsum(ranks < self.prefix)])
        reach = np.searchsorted(at, at[: len(near)] + self.width)
        near &= rare[reach] > rare[: len(near)]
        best = None
        for first in np.flatnonzero(near).tolist():
            end = first
            while end < reach[first] and text[end] == text[first]:
                end += 1
            present = set(ranks[first:end].tolist())
            found = len(present)
            if found < self.needed or not self.naming <= present:
                continue
            block = (int(text[first]), int(at[first] - text_offsets[text[first]]),
                     int(at[end - 1] - at[first] + 1), found / self.size)
            if best and (best[0] != block[0] or best[1] + best[2] <= block[1]):
                yield best
                best = None
            if best is None or block[3] > best[3]:
                best = block
        if best:
            yield best


def _scan(templates: list[_Template], phrases: Mapping[str, str]):
    phrase_words = [(_word_hashes(phrase), label) for phrase, label in phrases.items()]
    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    block = pa.struct([("label", pa.string()), ("word", pa.int64()), ("n_words", pa.int64()), ("containment", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[int] = []
            places: list[list] = [[] for _ in range(batch.num_rows)]
            blocks: list[list] = [[] for _ in range(batch.num_rows)]
            for run in text_runs(batch.column("text")):
                words = run.words(SEPARATORS)
                hashes, offsets = words.hashes(), words.text_offsets
                counts.extend(np.diff(offsets).tolist())
                for phrase, label in phrase_words:
                    starts = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                    for k in range(1, len(phrase)):
                        starts = starts[hashes[starts + k] == phrase[k]]
                    text = np.searchsorted(offsets, starts, side="right") - 1
                    for i, start in zip(text.tolist(), starts.tolist(), strict=True):
                        if start + len(phrase) <= offsets[i + 1]:
                            places[run.first + i].append({"label": label, "word": int(start - offsets[i])})
                for template in templates:
                    for i, word, width, containment in template.blocks(hashes, offsets):
                        blocks[run.first + i].append(
                            {"label": template.label, "word": word, "n_words": width, "containment": containment})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(places, pa.list_(place)),
                 pa.array(blocks, pa.list_(block))], ["doc_id", "n_words", "phrases", "blocks"])

    return scan


def scan_licenses(documents: DataFrame, templates: Mapping[str, str] = LICENSE_TEMPLATES,
                  phrases: Mapping[str, str] = LICENSE_PHRASES, containment: float = CONTAINMENT,
                  naming: Mapping[str, str] = NAMING_WORDS) -> DataFrame:
    """Find licence phrases and notices in whole texts.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Letter case A-Z does not matter. Returns one row per input row: ``doc_id,
    n_words, phrases`` (label and first word of every place where a phrase's
    words stand in a row) and ``blocks`` (label, first word, width and containment
    of every text block that holds at least ``containment`` of a template's words,
    among them all that ``naming`` lists for its label). A null or empty text has no
    words, phrases or blocks; an empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = template_word_counts(texts.select("text"), templates)
    ordered = [_Template(label, text, counts, containment, naming.get(label, "")) for label, text in templates.items()]
    return texts.mapInArrow(
        _scan(ordered, phrases), "doc_id long, n_words long, phrases array<struct<label string, word long>>, "
        "blocks array<struct<label string, word long, n_words long, containment double>>")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document: from phrases alone, and with notice blocks.

    ``score`` is 1 where a phrase names the licence, else the containment of the
    fullest block.
    """
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    listed = F.array_join(F.array_sort(F.array_distinct("phrases.label")), ",")
    both = F.array_join(F.array_sort(F.array_union("phrases.label", "blocks.label")), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        listed.alias("base_labels"), both.alias("labels"),
        F.when(F.size("phrases") > 0, F.lit(1.0)).otherwise(
            F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))
