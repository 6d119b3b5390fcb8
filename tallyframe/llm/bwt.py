"""Burrows-Wheeler transforms of text shards and their merge."""

from __future__ import annotations

import numpy as np

#: Ends every string of a shard; the byte never occurs in UTF-8.
SEPARATOR = 0xFF


#: Bytes by which a shard's suffixes are sorted for its transform.
SORTED_BYTES = 16


class Transform:
    """The Burrows-Wheeler transform of a cyclic text, sorted by a bounded context.

    ``order`` holds the start of each sorted suffix, ``before`` the byte that
    precedes it (the transform), and ``back`` the place of the suffix one byte
    longer. Suffixes that agree in all sorted bytes stand in any order.
    """

    def __init__(self, text: np.ndarray):
        size = len(text)
        around = np.resize(text, size + SORTED_BYTES).astype(np.uint64)
        words = np.zeros(size + SORTED_BYTES - 8, dtype=np.uint64)
        for k in range(8):
            words = words << np.uint64(8) | around[k : k + len(words)]
        self.order = np.lexsort([words[k : k + size] for k in range(SORTED_BYTES - 8, -1, -8)])
        self.place = np.empty(size, dtype=np.int64)
        self.place[self.order] = np.arange(size)
        self.before = text[self.order - 1]
        self.back = self.place[self.order - 1]


def merge_transforms(transforms: list[Transform], ends: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes of several shards by their transforms alone.

    ``ends`` gives, per shard, the text positions ``depth`` bytes after the
    suffixes that are wanted. They start as one shard after the other. Each pass
    reads the byte before every suffix from its shard's transform, steps back to
    the longer suffix, and deals the suffixes to that byte's place; after n passes
    they stand in order of their first n bytes. No two suffixes are compared.

    Returns, in merged order, each suffix's place in the concatenated transforms,
    and a number that neighbours share when their common prefix has ``depth``
    bytes or more.
    """
    first = np.concatenate([[0], np.cumsum([len(t.before) for t in transforms])])
    before = np.concatenate([t.before for t in transforms])
    back = np.concatenate([t.back + f for t, f in zip(transforms, first, strict=False)])
    place = np.concatenate([t.place[e] + f for t, e, f in zip(transforms, ends, first, strict=False)])
    interval = np.zeros(len(place), dtype=np.int32)
    new = np.zeros(len(place), dtype=bool)
    for _ in range(depth):
        byte = before[place]
        dealt = np.argsort(byte, kind="stable")
        byte, interval, place = byte[dealt], interval[dealt], back[place[dealt]]
        new[1:] = (byte[1:] != byte[:-1]) | (interval[1:] != interval[:-1])
        interval = np.cumsum(new, dtype=np.int32)
    return place, interval


def least_by_repeat(texts: list[np.ndarray], starts: list[np.ndarray], values: list[np.ndarray], depth: int) -> np.ndarray:
    """The least value among all wanted positions where the same ``depth`` bytes start.

    Per shard, ``starts`` are the wanted positions and ``values`` their values;
    the result has one number for each of them, shard after shard.
    """
    transforms = [Transform(t) for t in texts]
    place, interval = merge_transforms(transforms, [(s + depth) % len(t) for s, t in zip(starts, texts, strict=True)], depth)
    first = np.cumsum([0] + [len(t) for t in texts])
    # Back from places in the transforms to the wanted positions.
    position = np.concatenate([t.order + f for t, f in zip(transforms, first, strict=False)])[place]
    wanted = np.concatenate([s + f for s, f in zip(starts, first, strict=False)])
    number = np.searchsorted(wanted, position)
    least = np.minimum.reduceat(np.concatenate(values)[number], np.flatnonzero(np.diff(interval, prepend=-1)))
    out = np.empty(len(number), dtype=least.dtype)
    out[number] = least[interval]
    return out
