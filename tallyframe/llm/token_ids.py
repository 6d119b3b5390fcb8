"""Token ids of whole documents from a tokenizer file, for packing."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from tokenizers import Tokenizer

from tallyframe.llm.text_arrays import WHITE_SPACE, TextRun, Words, text_runs

#: A token follows every document.
END_ID = 2

#: The tokenizer parts text at white space and between letters and punctuation.
_BYTES = np.arange(256)
_LETTERS = ((_BYTES | 0x20) >= 0x61) & ((_BYTES | 0x20) <= 0x7A)
_PUNCTUATION = np.isin(_BYTES, list(b".,;:!?"))

#: Distinct words a worker remembers before it starts afresh; about 100 MB.
REMEMBERED_WORDS = 3_000_000
RUN_BYTES = 1 << 21


class RememberedIds:
    """Ids of stretches of text that are encoded by themselves.

    Each distinct stretch is encoded once and remembered by a 64-bit hash of its
    bytes. Subclasses say how to encode new ones.
    """

    def __init__(self) -> None:
        self._forget()

    def encode_new(self, stretches: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)
        self.starts, self.lengths = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        self.ids, self.used = np.zeros(1 << 20, dtype="<u4"), 0

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Encode new stretches; ``keys`` are their sorted hashes."""
        coded = self.encode_new(words)
        lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        end = self.used + int(lengths.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.zeros(2 * end - self.used, dtype="<u4")])
        self.ids[self.used : end] = np.fromiter(chain.from_iterable(coded), dtype="<u4", count=end - self.used)
        at = np.searchsorted(self.keys, keys)
        self.starts = np.insert(self.starts, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.keys, self.used = np.insert(self.keys, at, keys), end

    def ids_of(self, data: bytes, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all stretches in a row, and how many there are before each (and after the last)."""
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        new = np.ones(len(distinct), dtype=bool)
        if len(self.keys):
            new = self.keys[np.minimum(np.searchsorted(self.keys, distinct), len(self.keys) - 1)] != distinct
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
        known = np.searchsorted(self.keys, distinct)[place]
        lengths = self.lengths[known]
        stops = np.cumsum(lengths)
        ids = self.ids[np.repeat(self.starts[known] - (stops - lengths), lengths) + np.arange(stops[-1] if len(stops) else 0)]
        return ids, np.concatenate([[0], stops]).astype(np.int64)


class DocumentTokenizer(RememberedIds):
    """Encodes texts with a word tokenizer that drops white space and so treats every word by itself."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)

    def encode_new(self, stretches: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(stretches, add_special_tokens=False)]

    def _encode_run(self, run: TextRun) -> tuple[np.ndarray, np.ndarray]:
        words = Words(run, WHITE_SPACE, (_LETTERS, _PUNCTUATION))
        # The tokenizer lower-cases all but the names of its special tokens, such as <|endoftext|>.
        data = run.data.tobytes()
        ids, before = self.ids_of(data, words.starts, words.ends, words.hashes(fold_case=b"<|" not in data))
        offsets = before[words.text_offsets]
        return np.insert(ids, offsets[1:], END_ID), np.diff(offsets) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, the end id after each, and where each text starts.

        The starts have one more entry, the number of ids. Null texts are empty.
        """
        parts = [self._encode_run(run) for run in text_runs(texts, RUN_BYTES)]
        ids = np.concatenate([np.zeros(0, dtype="<u4"), *(p[0] for p in parts)])
        return ids, np.cumsum(np.concatenate([[0], *(p[1] for p in parts)]))


@lru_cache(maxsize=1)
def _load(path: str) -> DocumentTokenizer:
    return DocumentTokenizer(path)


def document_tokenizer(path: str) -> DocumentTokenizer:
    """The tokenizer of a file on this machine, or of the copy Spark distributed."""
    return _load(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)))


def default_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
