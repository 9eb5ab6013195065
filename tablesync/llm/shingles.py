"""Word shingles of whole texts as sorted arrays of 64-bit hashes.

A word is a run of characters other than U+0020 and U+0009 to U+000D, with A-Z
lower-cased.  All work happens on the UTF-8 bytes of an Arrow column with numpy,
so no Python string is made per word.  Two different shingles share a hash with
a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 19
"""Texts are hashed in runs of about this many bytes, which bounds the work arrays."""

_MUL = np.uint64(0x9E3779B97F4A7C15)
_ROOT = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _MUL)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(root: int, n: int) -> np.ndarray:
    out = np.full(n, root, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + (CHUNK_BYTES >> 2))
            up, down = _powers(_ROOT, size), _powers(pow(_ROOT, -1, 1 << 64), size)
            if size > 4 * CHUNK_BYTES:
                return up, down
            self.up, self.down = up, down
        return self.up, self.down


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's end points; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    bounds = np.frombuffer(ends, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start and end in them."""
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[raw]
    edges = inside[1:] != inside[:-1]
    cuts = bounds[(bounds > 0) & (bounds < len(raw))]
    cuts = np.unique(cuts[inside[cuts] & inside[cuts + 1]])  # two texts that touch inside a word
    at = np.flatnonzero(edges)
    if len(cuts):
        at = np.sort(np.concatenate([at, cuts, cuts]), kind="stable")
    starts, ends = at[::2], at[1::2]
    up, down = _POWERS.upto(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_CODES[raw] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * _MUL)
    return hashes, np.searchsorted(starts, bounds)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``words`` words as sorted hashes.

    A text with fewer words has its whole sequence as one shingle; a null text
    or one without words has none.
    """
    raw, bounds = text_bytes(texts)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, side="right")) - 1)
        part = bounds[first : last + 1]
        hashes, at = word_hashes(raw[part[0] : part[-1]], part - part[0])
        grams = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
        for k in range(words):
            grams = mix(grams * _MUL + hashes[k : k + len(grams)])
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= words:
                yield np.unique(grams[a : b - words + 1])
            elif b > a:
                one = np.array([b - a], dtype=np.uint64)
                for k in range(a, b):
                    one = mix(one * _MUL + hashes[k : k + 1])
                yield one
            else:
                yield np.zeros(0, dtype=np.uint64)
        first = last
