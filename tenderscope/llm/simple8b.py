"""Simple-8b coding: whole numbers packed in 64-bit words, a varying count in each.

The top four bits of a word are its selector, which gives the count and width of the
numbers in the other sixty. Selector 0 is an escape for a number of more than sixty bits:
its word holds the low sixty, and the next number in the stream is the rest. Numbers come
in blocks with known word offsets; no word spans two blocks, so blocks decode on their own
and many decode at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# (count, bits) by selector
LAYOUTS = [(1, 60), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
_COUNTS = np.array([c for c, _ in LAYOUTS])
_LOW = np.uint64((1 << 60) - 1)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of the numbers, and the first word of each block of BLOCK numbers."""
    values = np.asarray(values, np.uint64)
    edges = np.append(np.arange(0, len(values), BLOCK), len(values))
    large = np.flatnonzero(values > _LOW)
    escaped = np.zeros(len(values) + len(large), bool)
    if len(large):
        edges = edges + np.searchsorted(large, edges)
        escaped[large + np.arange(len(large))] = True
        values = np.insert(values, large + 1, values[large] >> np.uint64(60))
        values[escaped] &= _LOW
    end = np.repeat(edges[1:], np.diff(edges))
    take, selector = np.ones(len(values), np.int64), np.where(escaped, 0, 14)
    for s in range(13, 0, -1):  # the fullest layout that fits comes last
        count, bits = LAYOUTS[s]
        narrow = np.flatnonzero((values < 1 << bits) & ~escaped if len(large) else values < 1 << bits)
        first, last = narrow[: max(0, len(narrow) - count + 1)], narrow[count - 1 :]
        fits = first[(last - first == count - 1) & (last < end[first])]
        take[fits], selector[fits] = count, s
    place, firsts = edges[:-1].copy(), []
    while len(place):  # one word further in every block
        firsts.append(place)
        after = place + take[place]
        place = after[after < end[place]]
    firsts = np.sort(np.concatenate(firsts)) if firsts else np.zeros(0, np.int64)
    words = selector[firsts].astype(np.uint64) << np.uint64(60)
    for s, (count, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selector[firsts] == s)
        for j in range(count if len(own) else 0):
            words[own] |= values[firsts[own] + j] << np.uint64(bits * j)
    return words, np.searchsorted(firsts, edges[:-1])


def unpack(words: np.ndarray) -> np.ndarray:
    """The numbers in the words of one or more consecutive blocks."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    sizes = _COUNTS[selector]
    to = np.cumsum(sizes) - sizes
    out = np.empty(int(sizes.sum()), np.uint64)
    for s, (most, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selector == s)
        mask = np.uint64((1 << bits) - 1)
        for j in range(most if len(own) else 0):
            out[to[own] + j] = (words[own] >> np.uint64(bits * j)) & mask
    escaped = to[selector == 0]
    if len(escaped):
        out[escaped] |= out[escaped + 1] << np.uint64(60)
        out = np.delete(out, escaped + 1)
    return out
