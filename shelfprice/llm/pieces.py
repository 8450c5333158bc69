"""Splits texts into the pieces that byte-pair tokenizers encode on their own.

The splits are those of two published patterns, found on arrays of code points
instead of by a regular expression:

* :func:`spaced_pieces`: ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+|
  ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
* :func:`bare_pieces`: ``'s|'t|'re|'ve|'m|'ll|'d|\\p{L}+|\\p{N}|[^\\s\\p{L}\\p{N}]+``,
  dropping white space.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Callable

import numpy as np

from shelfprice.llm.words import power_tables

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
#: Characters with the Unicode property White_Space.
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@functools.cache
def _classes() -> np.ndarray:
    kinds = {"L": _LETTER, "N": _NUMBER}
    table = np.array(
        [kinds.get(unicodedata.category(chr(c))[0], _OTHER) for c in range(sys.maxunicode + 1)], np.uint8
    )
    table[_WHITE] = _SPACE
    return table


def joined(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """The texts as one, its code points and where each text begins, and its end."""
    text = "".join(texts)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return text, codes, np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])


def _contractions(codes: np.ndarray, edge: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Clears and sets piece starts for contractions whose apostrophe is in ``opens``."""
    ends = []
    padded = np.concatenate([codes, np.zeros(3, np.uint32)])
    broken = np.concatenate([edge, np.ones(3, bool)])
    one, two = padded[opens + 1], padded[opens + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~broken[opens + 1]
    long = np.zeros(len(opens), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    long &= ~broken[opens + 1] & ~broken[opens + 2]
    ends = np.concatenate([opens[short] + 2, opens[long] + 3])
    return opens[short | long] + 1, ends[ends < len(codes)]


def spaced_pieces(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces that keep all characters; one space may lead a piece."""
    kind = _classes()[codes]
    edge = np.zeros(len(codes), bool)
    edge[first[first < len(codes)]] = True
    space = kind == _SPACE
    before = np.concatenate([[False], space[:-1]])
    after_blank = np.concatenate([[False], codes[:-1] == 32]) & ~edge
    changed = np.concatenate([[True], kind[1:] != kind[:-1]])
    last_space = np.concatenate([~space[1:] & ~edge[1:], [False]])
    start = edge | np.where(space, ~before | last_space, np.where(before, ~after_blank, changed))
    cleared, added = _contractions(codes, edge, np.flatnonzero(start & (codes == ord("'"))))
    start[cleared] = False
    start[added] = True
    starts = np.flatnonzero(start)
    return starts, np.append(starts[1:], len(codes))


def bare_pieces(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces without white space; every digit is one."""
    kind = _classes()[codes]
    edge = np.zeros(len(codes), bool)
    edge[first[first < len(codes)]] = True
    start = edge | (kind == _NUMBER) | np.concatenate([[True], kind[1:] != kind[:-1]])
    cleared, added = _contractions(codes, edge, np.flatnonzero(start & (codes == ord("'"))))
    start[cleared] = False
    start[added] = True
    starts = np.flatnonzero(start)
    ends = np.append(starts[1:], len(codes))
    kept = kind[starts] != _SPACE
    return starts[kept], ends[kept]


def distinct(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One place of each distinct piece, and for every piece the number of its place.

    Pieces end where the next one starts; they are compared by a 64-bit key.
    """
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    power, inverse = power_tables(len(codes))
    sums = np.add.reduceat((codes + np.uint64(1)) * power[: len(codes)], starts)
    return np.unique(sums * inverse[starts], return_index=True, return_inverse=True)[1:]


def spread(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The parts of ``values`` at ``starts`` with ``sizes``, one after another."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


class PieceIds:
    """Token ids of texts, encoding each distinct piece once.

    ``encode`` takes new pieces and returns their ids in one array and the number
    of ids of each.  When ``limit`` pieces are known, all are forgotten before the
    next texts, which bounds the memory of a worker.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids, self._starts, self._sizes = (np.zeros(0, t) for t in (np.int32, np.int64, np.int64))

    def ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array and the number of ids of each text."""
        if len(self._known) > self._limit:
            self._forget()
        text, codes, first = joined(texts)
        starts, ends = spaced_pieces(codes, first)
        one, place = distinct(codes, starts)
        pieces = [text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]
        new = [p for p in pieces if p not in self._known]
        if new:
            ids, sizes = self._encode(new)
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
            self._starts = np.concatenate([self._starts, len(self._ids) + np.cumsum(sizes) - sizes])
            self._sizes = np.concatenate([self._sizes, sizes])
            self._ids = np.concatenate([self._ids, ids])
        at = np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))[place]
        sizes = self._sizes[at]
        sums = np.concatenate([[0], np.cumsum(sizes)])
        return spread(self._ids, self._starts[at], sizes), np.diff(sums[np.searchsorted(starts, first)])
