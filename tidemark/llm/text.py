"""Word and window hashes over whole Arrow string columns, with numpy.

A text column's UTF-8 bytes lie one after another in one Arrow buffer. The
functions here find words and hash them over that buffer at once, so no Python
string is made per word. Texts are taken in groups of a few megabytes (a longer
text forms its own group), which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tidemark.session import ship_with_tasks

ship_with_tasks(__name__)

GROUP_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# Bytes 0-127 that belong to words: everything but white space (space, \t to \r).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# Letters, digits and every non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@dataclass
class Group:
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column: their bytes and bounds."""
    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[Group]:
    """Cut a string column (nulls count as empty) into groups of about ``limit`` bytes."""
    values = column.fill_null("").cast(pa.large_string())
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(bounds, np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(values):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        last = min(last, len(values))
        own = offsets[row:last + 1]
        yield Group(row, own - own[0], data[own[0]:own[-1]])
        row = last


def runs(group: Group, inside: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of ``inside`` bytes, never across texts.

    A run also ends before every byte that ``breaks`` marks.

    The third array has, for each text, the index of its first run, and the
    number of runs at its end.
    """
    size = len(inside)
    cuts = group.offsets[:-1][group.offsets[:-1] < size]
    before = np.zeros(size, bool)
    before[1:] = inside[:-1]
    before[cuts] = False
    if breaks is not None:
        before &= ~breaks
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(size, bool)
    after[:-1] = inside[1:] if breaks is None else inside[1:] & ~breaks[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, group.offsets)


class Hasher:
    """64-bit polynomial hashes of byte ranges, from one running sum per group.

    Bytes are first replaced by fixed random numbers. Equal ranges get equal
    hashes wherever they stand.
    """

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.values = rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size + 1:
            size = max(size, GROUP_BYTES)
            for name, base in (("powers", _BASE), ("inverses", _INVERSE)):
                steps = np.full(size + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def sums(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=total[1:])
        return total

    def ranges(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def word(self, text: str) -> np.uint64:
        data = np.frombuffer(text.encode(), np.uint8)
        return self.ranges(self.sums(data), np.array([0]), np.array([len(data)]))[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def grams(words: np.ndarray, first_words: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of one text, and whether each is within one.

    ``first_words`` is the third result of ``runs``. Both results have one
    value per word: that of the window which starts there.
    """
    size = len(words)
    found = np.zeros(size, np.uint64)
    if size >= k:
        for j in range(k):
            found[:size - k + 1] = mix(found[:size - k + 1] * np.uint64(3) + words[j:size - k + 1 + j])
    ends = np.repeat(first_words[1:], np.diff(first_words))
    return found, np.arange(size) + k <= ends
