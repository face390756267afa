"""A run-length index of a block of text, and how far each position repeats in it.

The index is the Burrows-Wheeler transform kept as runs, with suffix positions and match
lengths sampled only where runs begin and end. In repetitive text there are far fewer runs
than bytes. Inside a run the match length of a position is that of the position before
it less one, so one pass over the text turns the samples into matching statistics.
"""

from __future__ import annotations

import numpy as np


def _runs(sorted_keys: np.ndarray) -> np.ndarray:
    """For each of the sorted keys, the place of the first that equals it."""
    first = np.zeros(len(sorted_keys), np.int64)
    first[1:] = np.where(sorted_keys[1:] != sorted_keys[:-1], np.arange(1, len(sorted_keys)), 0)
    return np.maximum.accumulate(first)


class RunIndex:
    """Index of pieces of text laid end to end; matches never cross a piece's end."""

    STEP = 7  # bytes that fit a sort key together with their number

    def __init__(self, raw: np.ndarray, offsets: np.ndarray):
        self.raw = raw
        n, lengths = len(raw), np.diff(offsets)
        self.left = np.repeat(offsets[1:], lengths) - np.arange(n)  # bytes up to the piece's end
        padded = np.concatenate([raw, np.zeros(self.STEP, np.uint8)])
        key = np.zeros(n, np.uint64)
        for j in range(self.STEP):
            key = (key << np.uint64(8)) | np.where(self.left > j, padded[j : n + j], 0).astype(np.uint64)
        key = (key << np.uint64(8)) | np.minimum(self.left, self.STEP).astype(np.uint64)
        order = np.argsort(key)
        ranks = np.empty(n, np.int64)  # how many suffixes are smaller as far as compared
        ranks[order] = _runs(key[order])
        self.levels, depth = [(self.STEP, ranks)], self.STEP
        while depth < (lengths.max() if len(lengths) else 0):
            # Only suffixes that tie so far and go on are compared further.
            tied = np.bincount(ranks, minlength=n)[ranks] > 1
            open_ = np.flatnonzero(tied & (self.left >= depth))
            after = np.where(self.left[open_] > depth, ranks[np.minimum(open_ + depth, n - 1)] + 1, 0)
            pair = ranks[open_] << 32 | after
            order = np.argsort(pair)
            pair = pair[order]
            ranks = ranks.copy()
            ranks[open_[order]] = (pair >> 32) + _runs(pair) - _runs(pair >> 32)
            depth *= 2
            self.levels.append((depth, ranks))
        self.suffixes = np.argsort(ranks << 32 | np.arange(n))  # equal suffixes by position

        before = np.full(n, -1, np.int64)
        before[1:] = raw[:-1]
        before[offsets[:-1][lengths > 0]] = -1  # nothing stands before a piece
        transform = before[self.suffixes]
        change = (transform[1:] != transform[:-1]) | (transform[1:] < 0)
        self.run_heads = np.flatnonzero(np.concatenate([[True], change])) if n else np.zeros(0, np.int64)
        self.run_ends = np.append(self.run_heads[1:] - 1, n - 1) if n else np.zeros(0, np.int64)

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at a and b, to the byte.

        A level's ranks are equal only if that many bytes, or both whole suffixes, are equal.
        """
        a, b, length, limit = a.copy(), b.copy(), np.zeros(len(a), np.int64), np.minimum(self.left[a], self.left[b])
        for depth, ranks in reversed(self.levels):
            open_ = np.flatnonzero(length < limit)
            same = open_[ranks[a[open_]] == ranks[b[open_]]]
            step = np.minimum(depth, limit[same] - length[same])
            length[same] += step
            inside = same[length[same] < limit[same]]
            a[inside] += depth
            b[inside] += depth
        open_ = np.flatnonzero(length < limit)
        for _ in range(self.STEP - 1):
            open_ = open_[(length[open_] < limit[open_]) & (self.raw[np.minimum(a[open_], len(self.raw) - 1)] == self.raw[np.minimum(b[open_], len(self.raw) - 1)])]
            length[open_] += 1
            a[open_] += 1
            b[open_] += 1
        return length

    def matching_statistics(self) -> np.ndarray:
        """For each position, the length of its longest match that starts anywhere else."""
        n = len(self.suffixes)
        best = np.zeros(n, np.int64)
        for rows, step in ((self.run_heads, -1), (self.run_ends, 1)):
            near = rows + step
            real = (near >= 0) & (near < n)
            sampled = np.full(n, -1, np.int64)
            sampled[self.suffixes[rows]] = 0
            sampled[self.suffixes[rows[real]]] = self._common(self.suffixes[rows[real]], self.suffixes[near[real]])
            last = np.maximum.accumulate(np.where(sampled >= 0, np.arange(n), -1))
            best = np.maximum(best, sampled[last] - (np.arange(n) - last))
        return best
