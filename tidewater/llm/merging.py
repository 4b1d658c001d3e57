"""Byte-pair merges replayed over many words at once.

The words' tokens lie in one long array.  Distinct pairs of neighbouring
tokens are looked up once, through an index from the pair to all its
positions.  Each pass then applies, in every word, the merge that comes next
in rank order, and only the pairs beside a merged token are looked up again.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.pieces import ragged

_NONE = np.int64(1) << 30  # rank of a pair that never merges
_LOW = np.int64(0xFFFFFFFF)


class MergeReplay:
    """Merges given as arrays: the pair ``left, right`` becomes ``token``; lower ``rank`` goes first."""

    def __init__(self, left: np.ndarray, right: np.ndarray, token: np.ndarray, rank: np.ndarray) -> None:
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        order = np.argsort(keys)
        self.keys, self.tokens, self.ranks = keys[order], token[order].astype(np.int64), rank[order].astype(np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank (upper half) and merged token (lower half) of every pair."""
        pairs, positions = np.unique(left << 32 | right, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        found = np.where(self.keys[at] == pairs, self.ranks[at] << 32 | self.tokens[at], _NONE << 32)
        return found[positions]

    def run(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of ``sizes`` first tokens each; returns the final tokens and sizes in the same order."""
        tokens, sizes = tokens.astype(np.int64), sizes.astype(np.int64)
        done_words, done_sizes, done_tokens = [], [], []
        words = np.flatnonzero(sizes)
        sizes = sizes[words]
        total = int(words[-1]) + 1 if len(words) else 0
        pairs = np.full(len(tokens), _NONE << 32)
        pairs[:-1] = self._look_up(tokens[:-1], tokens[1:]) if len(tokens) > 1 else pairs[:-1]
        pairs[np.cumsum(sizes) - 1] = _NONE << 32
        while len(words):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(pairs >> 32, starts)
            over = best == _NONE
            if over.any():
                rest = np.repeat(~over, sizes)
                done_words.append(words[over])
                done_sizes.append(sizes[over])
                done_tokens.append(tokens[~rest])
                tokens, pairs, words, sizes, best = tokens[rest], pairs[rest], words[~over], sizes[~over], best[~over]
                if not len(words):
                    break
                starts = np.cumsum(sizes) - sizes
            hits = np.flatnonzero(pairs >> 32 == np.repeat(best, sizes))
            at = hits[np.searchsorted(hits, starts)]  # the leftmost in each word
            tokens[at] = pairs[at] & _LOW
            keep = np.ones(len(tokens), dtype=bool)
            keep[at + 1] = False
            tokens, pairs = tokens[keep], pairs[keep]
            at -= np.arange(len(at))
            sizes = sizes - 1
            ends = np.cumsum(sizes)
            pairs[at] = _NONE << 32
            first, last = at > ends - sizes, at < ends - 1
            touched = np.concatenate([at[first] - 1, at[last]])
            if len(touched):
                pairs[touched] = self._look_up(tokens[touched], tokens[touched + 1])
        out = np.zeros(total, dtype=np.int64)
        if not done_words:
            return np.zeros(0, dtype=np.int64), out
        words, flat_sizes, flat = (np.concatenate(x) for x in (done_words, done_sizes, done_tokens))
        order = np.argsort(words)
        out[words] = flat_sizes
        return flat[ragged((np.cumsum(flat_sizes) - flat_sizes)[order], flat_sizes[order])], out


def split_and_merge(cut: list[list], first_tokens, replay: MergeReplay) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of texts given as lists of pieces, each distinct piece being merged once.

    ``first_tokens`` turns the list of distinct pieces into their first tokens
    and sizes.  Returns all ids in order and the number of ids of each text.
    """
    number: dict = {}
    which = np.fromiter((number.setdefault(p, len(number)) for pieces in cut for p in pieces), np.int64)
    counts = np.fromiter(map(len, cut), np.int64, len(cut))
    tokens, sizes = first_tokens(list(number))
    ids, sizes = replay.run(tokens, sizes)
    starts = np.cumsum(sizes) - sizes
    ends = np.concatenate([[0], np.cumsum(sizes[which])])[np.concatenate([[0], np.cumsum(counts)])]
    return ids[ragged(starts[which], sizes[which])], np.diff(ends)
