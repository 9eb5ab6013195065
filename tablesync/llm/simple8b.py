"""Simple-8b files: ids packed into 64-bit words.

The top four bits of a word are a selector; the other 60 hold as many ids of one
width as it says, the first in the lowest bits.  Selector 15 is an escape: the
next word is one id of more than 60 bits.  Blocks of ``BLOCK`` ids are coded on
their own, so a reader can start at any block and decode each selector's words
at once.  Layout, all numbers little-endian and 64 bits wide::

    words of all blocks | word offset of each block, and the end | blocks | ids | b"SIMPLE8B"
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

BLOCK = 1024
MAGIC = b"SIMPLE8B"
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 64])
ESCAPE = 15


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words for ``ids``, and each block's first word."""
    ids = np.ascontiguousarray(ids, dtype=np.uint64)
    n = len(ids)
    blocks = np.arange(0, n, BLOCK)
    if not n:
        return np.zeros(0, dtype=np.uint64), blocks
    need = np.zeros(n, dtype=np.uint8)
    for width in WIDTHS[:-1]:
        need += ids >= np.uint64(1 << int(width))
    room = np.minimum(BLOCK - np.arange(n) % BLOCK, n - np.arange(n))
    best = need.copy()  # a word of a single id
    best[best < 13] = 13
    wide, span = need, 1  # the widest of the next ``span`` ids
    for k in range(12, -1, -1):
        count = int(COUNTS[k])
        while span < count:
            step = min(span, count - span)
            grown = wide.copy()
            np.maximum(wide[:-step], wide[step:], out=grown[:-step])
            wide, span = grown, span + step
        best[(wide <= k) & (room >= count)] = k
    heads = np.zeros(n, dtype=bool)
    at, ends = blocks.copy(), np.minimum(blocks + BLOCK, n)
    while len(at):
        heads[at] = True
        at = at + COUNTS[best[at]]
        at, ends = at[at < ends], ends[at < ends]
    at = np.flatnonzero(heads)
    kinds = best[at]
    spots = np.cumsum(1 + (kinds == 14)) - 1 - (kinds == 14)
    words = np.zeros(int(spots[-1]) + 1 + int(kinds[-1] == 14), dtype=np.uint64)
    for k in np.unique(kinds):
        mine, where = at[kinds == k], spots[kinds == k]
        if k == 14:
            words[where], words[where + 1] = np.uint64(ESCAPE << 60), ids[mine]
            continue
        word = np.full(len(mine), int(k) << 60, dtype=np.uint64)
        for j in range(COUNTS[k]):
            word |= ids[mine + j] << np.uint64(j * WIDTHS[k])
        words[where] = word
    return words, spots[np.searchsorted(at, blocks)]


def decode(words: np.ndarray) -> np.ndarray:
    """The ids of whole blocks of words."""
    kinds = (words >> np.uint64(60)).astype(np.int64)
    marked = kinds == ESCAPE
    if marked.any():  # in a run of words that look like escapes, every second one is an id
        index = np.arange(len(words))
        start = np.maximum.accumulate(np.where(marked & ~np.append(False, marked[:-1]), index, 0))
        escapes = marked & ((index - start) % 2 == 0)
        raw = np.append(False, escapes[:-1])
        kinds[escapes], kinds[raw] = -1, 14
    counts = np.where(kinds >= 0, COUNTS[kinds], 0)
    starts = np.cumsum(counts) - counts
    out = np.empty(int(counts.sum()), dtype=np.uint64)
    for k in np.unique(kinds[kinds >= 0]):
        mine, where = words[kinds == k], starts[kinds == k]
        if k == 14:
            out[where] = mine
            continue
        for j in range(COUNTS[k]):
            out[where + j] = (mine >> np.uint64(j * WIDTHS[k])) & np.uint64((1 << int(WIDTHS[k])) - 1)
    return out


def write(stream, parts: Iterable[np.ndarray]) -> int:
    """Write ids that come in parts of any length; returns how many there were."""
    offsets, total, done, rest = [], 0, 0, np.zeros(0, dtype=np.uint64)

    def put(ids: np.ndarray) -> None:
        nonlocal total, done
        words, starts = encode(ids)
        stream.write(words.astype("<u8").tobytes())
        offsets.append(starts + done)
        total, done = total + len(ids), done + len(words)

    for part in parts:
        rest = np.concatenate([rest, part.astype(np.uint64)])
        whole = len(rest) // BLOCK * BLOCK
        put(rest[:whole])
        rest = rest[whole:]
    put(rest)
    table = np.concatenate([*offsets, [done]]).astype("<u8")
    stream.write(table.tobytes() + np.array([len(table) - 1, total], dtype="<u8").tobytes() + MAGIC)
    return total


def read(file, blocks: int = 1024) -> Iterator[np.ndarray]:
    """The ids of a file opened for random access, ``blocks`` blocks at a time."""
    size = file.size()
    file.seek(size - 24)
    tail = file.read(24)
    if tail[16:] != MAGIC:
        raise ValueError("not a Simple-8b file, or one that was not finished")
    count = int(np.frombuffer(tail[:8], dtype="<u8")[0])
    file.seek(size - 24 - 8 * (count + 1))
    table = np.frombuffer(file.read(8 * (count + 1)), dtype="<u8").astype(np.int64)
    for first in range(0, count, blocks):
        begin, end = int(table[first]), int(table[min(first + blocks, count)])
        file.seek(8 * begin)
        yield decode(np.frombuffer(file.read(8 * (end - begin)), dtype="<u8").astype(np.uint64))
