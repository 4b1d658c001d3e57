"""Vectorised views of many texts at once: words, lines and word shingles as 64-bit hashes.

All functions work on the UTF-8 bytes of an Arrow string column, a few
megabytes at a time, so that memory stays small however large a batch is.
Words are the longest runs of bytes other than blank, tab and the line breaks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_RADIX = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xD6E8FEB86659FD93)


class _Powers:
    """Powers of the radix and of its inverse modulo 2**64, extended when a longer text comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) <= n:
            size = max(n, SLICE_BYTES // 4 if n <= SLICE_BYTES // 4 else SLICE_BYTES) + 1
            self.up, self.down = (self._series(r, size) for r in (_RADIX, pow(_RADIX, -1, 1 << 64)))
        return self.up, self.down

    @staticmethod
    def _series(radix: int, size: int) -> np.ndarray:
        factors = np.full(size, radix, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole word (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@dataclass
class TextSlice:
    """Texts ``first`` to ``first + len(self)`` of a column: their bytes and where each text begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        return ~_SPACE[self.data]

    @cached_property
    def _sums(self) -> np.ndarray:
        up, _ = _POWERS.upto(len(self.data))
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum((self.data + np.uint64(1)) * up[: len(self.data)], out=sums[1:])
        return sums

    def hashes(self, starts: np.ndarray, ends: np.ndarray, block: int = 256) -> np.ndarray:
        """A 64-bit hash of every byte range; equal ranges have equal hashes.

        Powers modulo ``2**64`` can't tell some ranges of over a thousand
        bytes apart, so long ranges are hashed in blocks, which are mixed
        before they are added up.  Only hashes with one ``block`` size compare.
        """
        found = self._block_hashes(starts, np.minimum(ends, starts + block))
        long = np.flatnonzero(ends - starts > block)
        if len(long):
            first, last = starts[long], ends[long]
            blocks = (last - first - 1) // block + 1
            edges = np.cumsum(blocks) - blocks
            place = np.arange(blocks.sum()) - np.repeat(edges, blocks)
            at = np.repeat(first, blocks) + block * place
            parts = self._block_hashes(at, np.minimum(at + block, np.repeat(last, blocks)))
            found[long] = mix(np.add.reduceat(parts * (mix(place.astype(np.uint64) + _STEP) | np.uint64(1)), edges))
        return found

    def _block_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        _, down = _POWERS.upto(len(self.data))
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    @cached_property
    def word_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        inside, edges = self.in_word, self.offsets[self.offsets < len(self.data)]
        before = np.empty_like(inside)
        before[1:] = inside[:-1]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.zeros_like(inside)
        after[:-1] = inside[1:]
        after[edges[edges > 0] - 1] = False
        return starts, np.flatnonzero(inside & ~after) + 1

    @cached_property
    def words(self) -> np.ndarray:
        """Hash of every word, in reading order."""
        return self.hashes(*self.word_bounds)

    @cached_property
    def word_rows(self) -> np.ndarray:
        """Index of each text's first word, and the number of words at the end."""
        return np.searchsorted(self.word_bounds[0], self.offsets)

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        sums = np.zeros(len(marked) + 1, dtype=np.int64)
        np.cumsum(marked, out=sums[1:])
        return np.diff(sums[self.offsets])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``size`` words that lies within one text."""
        n = len(self.words) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        joined = self.words[:n].copy()
        for k in range(1, size):
            joined = joined * _STEP + self.words[k : n + k]
        whole = np.ones(n, dtype=bool)
        for back in range(1, size):
            cut = self.word_rows[1:-1] - back
            whole[cut[(cut >= 0) & (cut < n)]] = False
        at = np.flatnonzero(whole)
        return mix(joined[at]), at

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word shingles and where those of each text begin; a text of fewer words has its words instead."""
        found, at = self.windows(size)
        counts = np.diff(self.word_rows)
        if ((counts > 0) & (counts < size)).any():
            short = np.flatnonzero(np.repeat(counts < size, counts))
            order = np.argsort(np.concatenate([at, short]), kind="stable")
            found = np.concatenate([found, mix(self.words[short] ^ _STEP)])[order]
            counts = np.where(counts < size, counts, counts - size + 1)
        else:
            counts = np.maximum(counts - size + 1, 0)
        return found, np.concatenate([[0], np.cumsum(counts)])


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``size`` bytes; a null counts as an empty text."""
    column = pc.fill_null(column, "" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
