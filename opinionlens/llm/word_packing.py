"""Word-aligned packing of token ids: each 64-bit word holds a 4-bit selector and
as many ids as fit at that selector's width.

Ids are packed in blocks of ``BLOCK`` ids. Every block begins a new word, so all
blocks pack and unpack side by side in array operations, and a reader can start at
any block. Ids too wide for the shared widths escape into a word of their own.
"""

from __future__ import annotations

import numpy as np

BLOCK = 4096

#: Ids per word and bits per id, by selector; the last is the escape.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_LARGEST = (np.uint64(1) << WIDTHS.astype(np.uint64)) - np.uint64(1)


_SMALL = np.searchsorted(_LARGEST, np.arange(1 << 16, dtype=np.uint64)).astype(np.int8)


def _width_index(ids: np.ndarray) -> np.ndarray:
    """Index of the narrowest width that holds each id."""
    if ids.max() < len(_SMALL):
        return _SMALL[ids]
    return np.searchsorted(_LARGEST, ids).astype(np.int8)


def _choose(ids: np.ndarray) -> np.ndarray:
    """For a word beginning at each position, the selector holding the most ids."""
    n = len(ids)
    room = np.resize(np.arange(BLOCK, 0, -1, dtype=np.int16), n)
    rest = n % BLOCK
    if rest:
        room[-rest:] = np.arange(rest, 0, -1)
    selector = np.full(n, len(COUNTS) - 1, dtype=np.int8)
    widest, span = _width_index(ids), 1  # widest[i]: over ids i .. i + span - 1
    for k in range(len(COUNTS) - 2, -1, -1):
        count = int(COUNTS[k])
        while span < count:
            step = min(span, count - span)
            grown = widest.copy()
            grown[:-step] = np.maximum(widest[:-step], widest[step:])
            widest, span = grown, span + step
        fits = (widest <= k) & (room >= count)
        if not fits.any():
            break  # nor would more, narrower ids
        selector[fits] = k
    return selector


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit words of all blocks, and the number of words in each block."""
    ids = np.ascontiguousarray(ids, dtype=np.uint64)
    n = len(ids)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    selector = _choose(ids)
    count = COUNTS[selector]
    begins = np.zeros(n, dtype=bool)
    at = np.arange(0, n, BLOCK)
    ends = np.minimum(at + BLOCK, n)
    while len(at):
        begins[at] = True
        at = at + count[at]
        inside = at < ends
        at, ends = at[inside], ends[inside]
    starts = np.flatnonzero(begins)
    chosen = selector[starts]
    words = np.zeros(len(starts), dtype=np.uint64)
    for k in np.unique(chosen):
        mine = np.flatnonzero(chosen == k)
        word = np.full(len(mine), k, dtype=np.uint64) << np.uint64(60)
        for j in range(COUNTS[k]):
            word |= ids[starts[mine] + j] << np.uint64(j * WIDTHS[k])
        words[mine] = word
    return words, np.bincount(starts // BLOCK, minlength=-(-n // BLOCK))


def unpack(words: np.ndarray) -> np.ndarray:
    """All ids of whole blocks, in order."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[chosen]
    out_at = np.cumsum(count) - count
    ids = np.empty(int(count.sum()), dtype=np.uint64)
    for k in np.unique(chosen):
        mine = np.flatnonzero(chosen == k)
        for j in range(COUNTS[k]):
            ids[out_at[mine] + j] = (words[mine] >> np.uint64(j * WIDTHS[k])) & _LARGEST[k]
    return ids
