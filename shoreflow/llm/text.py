"""Vectorised word and line tables over Arrow string columns.

All functions work on the raw UTF-8 bytes of many documents at once. Words are
runs of bytes outside a separator set of ASCII characters, so no multi-byte
character is ever cut. Each word gets a 64-bit polynomial hash, computed from
prefix sums; equality of hashes stands for equality of words (for random text,
the chance that any two of n distinct words collide is about n^2 / 2^65).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def byte_set(*members: int | str) -> np.ndarray:
    """A lookup table over byte values that is true for ``members``."""
    table = np.zeros(256, bool)
    for member in members:
        table[[ord(c) for c in member] if isinstance(member, str) else member] = True
    return table


WHITE_SPACE = byte_set(" \t\n\v\f\r")
NEWLINE = byte_set("\n")


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its ``len + 1`` offsets; nulls are empty texts."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def row_groups(offsets: np.ndarray, limit: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each (a longer single row stands alone)."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijective finaliser)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, BLOCK + 4096), _powers(_INVERSE, BLOCK + 4096)


class Words:
    """Words of a group of documents: byte range, document index and hash of each.

    ``prefix`` adds a second hash of each word's first ``prefix`` bytes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE,
                 lower: bool = False, prefixes: tuple[int, ...] = ()):
        starts, ends, hashes, heads = [], [], [], [[] for _ in prefixes]
        codes = _LOWER_CODES if lower else _CODES
        at, stop = int(offsets[0]), int(offsets[-1])
        while at < stop:
            end = min(at + BLOCK, stop)
            while end < stop and not separators[data[end]]:
                tail = separators[data[end:end + 4096]]
                end = min(stop, end + (int(tail.argmax()) if tail.any() else len(tail)))
            block = data[at:end]
            inside = ~separators[block]
            cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            begins[cuts] = inside[cuts]
            finishes = inside.copy()
            finishes[:-1] &= ~inside[1:]
            cuts = cuts[cuts > 0] - 1
            finishes[cuts] = inside[cuts]
            s, e = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
            powers, inverses = _POWERS, _INVERSES
            if len(block) > len(powers):
                powers, inverses = _powers(_BASE, len(block)), _powers(_INVERSE, len(block))
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum(codes[block] * powers[:len(block)], out=sums[1:])
            hashes.append(mix((sums[e] - sums[s]) * inverses[s]))
            for k, length in enumerate(prefixes):
                heads[k].append(mix((sums[np.minimum(s + length, e)] - sums[s]) * inverses[s]))
            starts.append(s + at)
            ends.append(e + at)
            at = end
        join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.starts, self.ends = join(starts, np.int64), join(ends, np.int64)
        self.hashes = join(hashes, np.uint64)
        self.heads = [join(h, np.uint64) for h in heads]
        self.docs = np.searchsorted(offsets, self.starts, "right") - 1

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``size`` words inside one document, and the index of its first word."""
        if len(self.hashes) < size:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        count = len(self.hashes) - size + 1
        total = np.zeros(count, np.uint64)
        for k in range(size):
            total = mix(total + self.hashes[k:k + count])
        at = np.flatnonzero(self.docs[:count] == self.docs[size - 1:])
        return total[at], at


def counts_between(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``flags`` (aligned with byte ``offsets[0]``) are set in each document."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    at = offsets - offsets[0]
    return sums[at[1:]] - sums[at[:-1]]
