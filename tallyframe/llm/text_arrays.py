"""Vectorised word hashing over Arrow string columns.

Texts arrive in Arrow batches inside ``mapInArrow`` tasks. These helpers view a
run of texts as one byte array and find and hash all their words with NumPy, so
no Python code runs per word. Memory is about 50 times the bytes of a run; runs
hold :data:`RUN_BYTES` bytes, or one text when that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash

RUN_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


#: One random 64-bit value per byte.
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
#: Every byte, with a-z for A-Z.
_LOWER_CASE = np.arange(256, dtype=np.uint8)
_LOWER_CASE[65:91] += 32


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        steps = np.full(length, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return of(_MULTIPLIER), of(_INVERSE)


_LANE = 8
#: Bytes of a stretch that are hashed eight at a time for all stretches together; longer ones go one by one.
_LONG = 64
_LANE_MASKS = np.array([(1 << (8 * n)) - 1 for n in range(_LANE + 1)], dtype=np.uint64)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every stretch, without known collisions."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(_LANE, dtype=np.uint8)])
    lanes = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    hashes = mix(lengths.astype(np.uint64) + np.uint64(1)) if len(lengths) else np.zeros(0, dtype=np.uint64)
    going = np.flatnonzero((lengths > 0) & (lengths <= _LONG))
    done = 0
    while len(going):
        rest = lengths[going] - done
        hashes[going] = mix(hashes[going] ^ (lanes[starts[going] + done] & _LANE_MASKS[np.minimum(rest, _LANE)]))
        going, done = going[rest > _LANE], done + _LANE
    long = np.flatnonzero(lengths > _LONG)
    if len(long):
        view = memoryview(padded)
        hashes[long] = [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist(), strict=True)]
    return hashes


class SpanHashes:
    """Hashes of stretches of one short length, from one pass over a byte array.

    Sums of powers modulo 2^64 collide for some texts of a thousand bytes and
    more; use :func:`stretch_hashes` for stretches of any length.
    """

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        up, self.down = _powers(1 << max(20, int(self.size).bit_length()))
        values = _BYTE_VALUES[data]
        values *= up[: self.size]
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        np.cumsum(values, out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def of_length(self, length: int) -> np.ndarray:
        """Hashes of all stretches of one length, good for choosing the least."""
        spans = self.sums[length:] - self.sums[:-length]
        spans *= self.down[: len(spans)]
        spans ^= spans >> np.uint64(32)
        spans *= np.uint64(0xD6E8FEB86659FD93)
        return spans


class TextRun:
    """Consecutive texts of one column as a single byte array.

    ``offsets[i]:offsets[i + 1]`` are the bytes of text ``first + i``.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray):
        self.first, self.data, self.offsets = first, data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, separators: np.ndarray = WHITE_SPACE) -> Words:
        return Words(self, separators)


class Words:
    """Word boundaries and hashes of a run of texts.

    ``starts`` and ``ends`` are byte positions in the run; the words of text i
    are ``text_offsets[i]:text_offsets[i + 1]``. ``breaks`` holds two sets of bytes:
    a word also ends between a byte of the first and a byte of the second.
    """

    def __init__(self, run: TextRun, separators: np.ndarray, breaks: tuple[np.ndarray, np.ndarray] | None = None):
        inside = ~separators[run.data]
        size = len(run.data)
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        if breaks:
            parted = breaks[0][run.data[:-1]] & breaks[1][run.data[1:]]
            begins[1:] |= parted
            stops[:-1] |= parted
        edges = run.offsets[(run.offsets > 0) & (run.offsets < size)]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
        self.run = run
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.text_offsets = np.searchsorted(self.starts, run.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, fold_case: bool = True) -> np.ndarray:
        """A 64-bit hash of every word's bytes, A-Z lower-cased unless told otherwise."""
        data = _LOWER_CASE[self.run.data] if fold_case else self.run.data
        return stretch_hashes(data, self.starts, self.ends)


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[TextRun]:
    """Cut a string column into runs of whole texts; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + run_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first : last + 1]
        yield TextRun(first, data[part[0] : part[-1]], part - part[0])
        first = last


def shingle_hashes(hashes: np.ndarray, text_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words, and their offsets per text.

    A text with fewer words (but at least one) has one shingle: its whole word
    sequence. A text without words has none.
    """
    factor = np.uint64(0xD6E8FEB86659FD93)
    counts = np.diff(text_offsets)
    whole = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    offsets = np.concatenate([[0], np.cumsum(whole)])
    first_word = np.repeat(text_offsets[:-1] - offsets[:-1], whole) + np.arange(offsets[-1])
    lengths = np.repeat(np.minimum(counts, size), whole)
    joined = np.zeros(len(first_word), dtype=np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        word = padded[first_word + k]
        joined = np.where(k < lengths, joined * factor + word, joined)
    return mix(joined + lengths.astype(np.uint64)), offsets
