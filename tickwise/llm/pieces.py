"""Splits texts into the pieces that byte-level BPE encodes one by one.

The split is the one of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

worked out for a whole block of texts at once. Most pieces of a corpus repeat,
so each worker keeps the ids of the pieces it has met.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np

from tickwise.llm.blocks import mix, powers, seal_long

_OTHER, _LETTER, _NUMBER, _SPACE, _END = range(5)
# Code points with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_KEPT_PIECES = 1 << 20
_VALUES = np.random.default_rng(20240608).integers(1, 1 << 63, 1 << 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kinds = np.zeros(sys.maxunicode + 1, np.uint8)
    first = [unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)]
    letters = np.array(first)
    kinds[letters == "L"], kinds[letters == "N"] = _LETTER, _NUMBER
    kinds[WHITE_SPACE] = _SPACE
    return kinds


def gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges [start, start + size) of ``pool``, one after another."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def split(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one, its code points, starts and ends of the pieces, and how many each text has."""
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends_at = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = _kinds()[points]
    kinds[ends_at] = _END
    begins = np.ones(len(points) + 1, bool)
    begins[1:-1] = kinds[1:] != kinds[:-1]
    begins[ends_at] = True
    begins[ends_at + 1] = True
    # The last of several white-space characters before a word stands alone, or leads the word if it is a space.
    last = np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] < _SPACE))
    begins[last] = True
    begins[last[points[last] == 0x20] + 1] = False
    for i in np.flatnonzero((points == 0x27) & begins[:-1]):
        size = next((len(s) for s in ("s", "t", "re", "ve", "m", "ll", "d") if joined.startswith(s, i + 1)), 0)
        if size and kinds[i] != _END:
            begins[i + 1] = False
            begins[i + 1 + size] |= kinds[i + 1 + size] == _LETTER
    starts = np.flatnonzero(begins)
    starts, ends = starts[:-1], starts[1:]
    real = kinds[starts] != _END
    counts = np.diff(np.searchsorted(starts, ends_at, side="left"), prepend=0) - np.arange(len(texts)).clip(0, 1)
    return joined, points, starts[real], ends[real], counts


def split_before_spaces(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`split`, with a new piece wherever spaces follow another character."""
    joined = "\n".join([*texts, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    ends_at = np.cumsum([len(t) + 1 for t in texts]) - 1
    space, begins = points == 0x20, np.ones(len(points) + 1, bool)
    begins[1:-1] = space[1:] & ~space[:-1]
    begins[ends_at] = begins[ends_at + 1] = True
    starts = np.flatnonzero(begins)
    starts, ends = starts[:-1], starts[1:]
    real = np.ones(len(starts), bool)
    real[np.searchsorted(starts, ends_at)] = False
    starts, ends = starts[real], ends[real]
    return joined, points, starts, ends, np.diff(np.searchsorted(starts, ends_at), prepend=0)


class PieceEncoder:
    """Token ids of texts from ``encode``, which is given lists of new pieces.

    ``encode`` returns the ids of all pieces, one after another, and how many each
    piece has. Known pieces take 20 bytes each and 4 more for every id.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], split: Callable = split):
        self.encode, self.split = encode, split
        self._clear()

    def _clear(self) -> None:
        self.keys, self.places, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.pool, self.used = np.zeros(1 << 16, np.uint32), 0  # ids of all known pieces

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each text has."""
        joined, points, starts, ends, counts = self.split(texts)
        distinct, some, which = np.unique(piece_hashes(joined, points, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > _KEPT_PIECES:
            self._clear()
        at = np.searchsorted(self.keys, distinct)
        # A hash is known if there is one more key up to it than below it.
        new = np.flatnonzero(np.searchsorted(self.keys, distinct, side="right") == at)
        self._add(at[new], distinct[new], [joined[a:b] for a, b in zip(starts[some[new]].tolist(), ends[some[new]].tolist())])
        at = np.searchsorted(self.keys, distinct)[which]
        sizes = self.sizes[at].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(sizes)])
        return gather(self.pool, self.places[at], sizes), np.diff(total[np.concatenate([[0], np.cumsum(counts)])])

    def _add(self, at: np.ndarray, keys: np.ndarray, new: list[str]) -> None:
        """Learn pieces with ascending ``keys``, which belong before the known ones ``at``."""
        if not new:
            return
        ids, sizes = self.encode(new)
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(ids)] = ids
        self.keys = np.insert(self.keys, at, keys)
        self.places = np.insert(self.places, at, self.used + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.used += len(ids)


def piece_hashes(joined: str, points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the pieces [start, end) of ``joined``, whose code points are ``points``."""
    sums = np.zeros(len(points) + 1, np.uint64)
    ahead, back = powers(len(points) + 1)
    np.cumsum((_VALUES[points & np.uint32(0xFFFF)] + (points >> np.uint32(16)).astype(np.uint64)) * ahead[:-1], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return seal_long(hashes, starts, ends, lambda a, b: joined[a:b].encode("utf-8", "surrogatepass"))
