"""Words of whole texts as 64-bit keys, computed on Arrow buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return.  All functions work on the joined bytes of many texts at
once, so the cost per word is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes (a longer text alone).
SLICE_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_is_space = np.zeros(256, dtype=bool)
_is_space[[32, *range(9, 14)]] = True

_plain = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_plain[_is_space] = 0
_folded = _plain.copy()
_folded[65:91] = _plain[97:123]

_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields (first row, end row, bytes, offsets) of slices of whole texts.

    A null text counts as an empty one.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that lie in ``data`` at ``offsets``."""
    inside = ~_is_space[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def word_keys(words: Words, fold_case: bool = False) -> np.ndarray:
    """A 64-bit key for every word; ``fold_case`` takes A-Z as a-z."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    power, inverse = power_tables(len(words.data))
    table = _folded if fold_case else _plain
    sums = np.add.reduceat(table[words.data] * power[: len(words.data)], words.starts)
    return mixed(sums * inverse[words.starts])


class Runs:
    """Keys of runs of consecutive words."""

    def __init__(self, keys: np.ndarray):
        self._power, self._inverse = power_tables(len(keys) + 1)
        self._sums = np.zeros(len(keys) + 1, np.uint64)
        np.cumsum(keys * self._power[: len(keys)], out=self._sums[1:])

    def keys(self, starts: np.ndarray, size) -> np.ndarray:
        """Keys of the runs of ``size`` words (a number or an array) at ``starts``."""
        whole = (self._sums[starts + size] - self._sums[starts]) * self._inverse[starts]
        return mixed(whole + np.asarray(size).astype(np.uint64))


def run_starts(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all runs of ``size`` words inside one text, and runs per text."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    ends = np.cumsum(counts)
    starts = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[:-1] - (ends - counts), counts)
    return starts, counts


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit keys (the finalizer of SplitMix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        size = 1 << (size - 1).bit_length()
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers
