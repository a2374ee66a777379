"""Array-at-a-time hashing of words and byte strings over Arrow text columns.

Hashes are polynomials over per-byte constants, computed modulo 2**64 with one
running sum, so the hash of any span of a text costs two lookups. Texts are cut
into pieces of bounded size, so memory does not follow the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
#: Tables of powers grow by this many entries.
POWER_STEP = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        upper = (codes >= 65) & (codes <= 90)
        codes = np.where(upper, codes + np.uint64(32), codes)
    return mix(codes + np.uint64(0x51ED270B35AE1F2D))


_known_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``. One table a base is kept, as long as was ever needed."""
    known = _known_powers.get(int(base))
    if known is None or len(known) < n:
        known = np.ones((n // POWER_STEP + 1) * POWER_STEP, dtype=np.uint64)
        done, step = 1, int(base)
        while done < len(known):
            known[done : 2 * done] = known[: min(done, len(known) - done)] * np.uint64(step)
            done, step = 2 * done, step * step % (1 << 64)
        _known_powers[int(base)] = known
    return known[:n]


class SpanHasher:
    """Hashes of arbitrary spans of one byte array."""

    def __init__(self, data: np.ndarray, fold_case: bool = False):
        sums = byte_values(fold_case)[data]
        sums *= powers(BASE, len(data))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(sums, out=self.sums[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text begins (n + 1 offsets)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    return data[first:last], (offsets - first) if len(texts) else np.zeros(1, np.int64)


def row_slices(offsets: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold at most ``limit`` bytes together, or one longer text."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(n, max(row + 1, end))
        yield row, end
        row = end


#: Bytes between words: ASCII white space, or every ASCII byte that is no letter or digit.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE
               ) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without separators; no run crosses a text's end."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gap = separators[data]
    opens = ~gap
    opens[1:] &= gap[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    opens[inner] = ~gap[inner]
    closes = np.zeros(len(data) + 1, dtype=bool)
    closes[1:-1] = gap[1:] & ~gap[:-1]
    closes[-1] = not gap[-1]
    closes[inner] |= ~gap[inner - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes)


def pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut one long text before white space, into pieces of about ``PIECE_BYTES``."""
    at = 0
    while at < len(data):
        end = at + PIECE_BYTES
        if end < len(data):
            ahead = end
            while ahead < len(data):
                found = np.flatnonzero(WHITE_SPACE[data[ahead : ahead + PIECE_BYTES]])
                if len(found):
                    break
                ahead += PIECE_BYTES
            end = ahead + int(found[0]) if ahead < len(data) else len(data)
        end = min(end, len(data))
        yield at, end
        at = end


def text_parts(texts: pa.Array) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Yield ``(first_row, parts)`` for slices of the texts, a part being bytes and offsets.

    Several parts are the pieces of one long text.
    """
    data, offsets = flat_bytes(texts)
    for first, end in row_slices(offsets):
        part, local = data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        if end == first + 1 and len(part) > PIECE_BYTES:
            yield first, [(part[a:b], np.array([0, b - a])) for a, b in pieces(part)]
        else:
            yield first, [(part, local)]


def joined(found: list[tuple]) -> tuple:
    """One ``(hashes, bounds, extra)`` from those of a slice's parts."""
    if len(found) == 1:
        return found[0]
    hashes = np.concatenate([f[0] for f in found])
    extra = None if found[0][2] is None else np.concatenate([f[2] for f in found])
    return hashes, np.array([0, len(hashes)]), extra


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, features=None) -> Iterator[tuple]:
    """Yield ``(first_row, hashes, bounds, extra)`` for slices of the texts.

    ``hashes`` holds one 64-bit hash per word in text order, A-Z read as a-z;
    ``bounds`` the index of each row's first word (rows + 1 entries).
    ``features(hasher, data, starts, ends)`` may return one more value per word.
    """
    for first, parts in text_parts(texts):
        found = [_hash_words(*part, separators, features) for part in parts]
        yield first, *joined(found)


def _hash_words(data, offsets, separators, features):
    starts, ends = word_spans(data, offsets, separators)
    hasher = SpanHasher(data, fold_case=True)
    extra = features(hasher, data, starts, ends) if features else None
    return hasher(starts, ends), np.searchsorted(starts, offsets), extra


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words, and the row of each run.

    A row with fewer words, but at least one, gives its whole sequence as one run.
    """
    lengths = np.diff(bounds)
    count = np.where(lengths >= width, lengths - width + 1, 0)
    rows = np.repeat(np.arange(len(lengths)), count)
    at = np.arange(count.sum()) + np.repeat(bounds[:-1] - np.cumsum(count) + count, count)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        out = out * BASE + hashes[at + k]
    short = np.flatnonzero((lengths > 0) & (lengths < width))
    if len(short):
        whole = np.zeros(len(short), dtype=np.uint64)
        for k in range(width - 1):
            inside = lengths[short] > k
            whole[inside] = whole[inside] * BASE + hashes[bounds[short][inside] + k]
        out = np.concatenate([out, whole + lengths[short].astype(np.uint64)])
        rows = np.concatenate([rows, short])
    return mix(out), rows
