"""A growing table from text pieces to their token ids, looked up for millions of pieces at once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tidewater.llm.textbytes import TextSlice


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class PieceTable:
    """Token ids by the 64-bit hash of a piece.

    ``encode`` turns a list of distinct pieces (bytes) into all their ids and the
    number of ids of each; it runs only on pieces not seen before.  Beyond ``most`` pieces the table is
    emptied and fills again, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], most: int = 3_000_000) -> None:
        self.encode, self.most = encode, most
        self._clear()

    def _clear(self) -> None:
        self.keys, self.starts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        self.sizes, self.ids = np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.uint32)

    def _learn(self, part: TextSlice, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.keys) > self.most:
            self._clear()
        data = part.data.tobytes()
        ids, sizes = self.encode([data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
        own = np.cumsum(sizes, dtype=np.int64) - sizes + len(self.ids)
        at = np.searchsorted(self.keys, keys)
        self.keys, self.starts = np.insert(self.keys, at, keys), np.insert(self.starts, at, own)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])

    def look_up(self, part: TextSlice, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in order, and the number of ids of each piece."""
        keys, first, which = np.unique(part.hashes(starts, ends), return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        if len(new):
            before = len(self.keys)
            self._learn(part, keys[new], starts[first[new]], ends[first[new]])
            if len(self.keys) != before + len(new):  # the table was emptied first
                return self.look_up(part, starts, ends)
            at = np.searchsorted(self.keys, keys)
        at = at[which]
        sizes = self.sizes[at].astype(np.int64)
        return self.ids[ragged(self.starts[at], sizes)], sizes
