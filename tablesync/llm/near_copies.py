"""Near copies by MinHash signatures and a multi-index Hamming join.

A text's signature has 64 components of 16 bits, each the hashed minimum of its
shingles under another order.  Two sets differ in each component with a chance of
one minus their similarity, so sets of similarity 0.8 differ in more than 31 of
them once in ten million pairs.

Signatures are cut into 16 chunks.  By the pigeonhole principle two that differ in
up to 31 components have a chunk with one difference at most, so every chunk is
indexed once without each of its components, and all such pairs share a key.  Who
shares keys is settled in two passes, so that no group lists all its pairs:

1. everyone is compared with the smallest document of each of its keys;
2. under keys that still hold several groups, documents of different groups are
   compared by their signatures and by their smallest shingles, each pair under the
   first key that it shares.

What passes is confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.shingles import mix, shingle_sets
from tablesync.llm.staging import Staging

COMPONENTS = 64
CHUNKS = 16
WIDTH = COMPONENTS // CHUNKS
FARTHEST = 2 * CHUNKS - 1
"""Most differing components of two signatures that surely share a key."""

SKETCH = 256
"""Shingles by which candidates are compared before their texts are."""

RUN = 2_000
"""Documents that are compared at a time under one key or with one text."""

FLUSH = 2_000_000
"""Shingles that are signed together, apart from a single longer text."""

_FILL = np.uint32(0xFFFFFFFF)
_FACTORS = mix(np.arange(1, COMPONENTS + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of components per set of hashes; those of an empty set are 0."""
    out = np.zeros((len(sets), COMPONENTS), dtype=np.uint16)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        flat = np.concatenate([sets[i] for i in filled])
        starts = np.cumsum(sizes[filled]) - sizes[filled]
        for k, factor in enumerate(_FACTORS):
            out[filled, k] = mix(np.minimum.reduceat(flat * factor, starts)).astype(np.uint16)
    return out


def index_keys(signed: np.ndarray) -> np.ndarray:
    """For each signature its chunks' keys, one without each component of the chunk."""
    lanes = signed.astype(np.int64).reshape(len(signed), CHUNKS, WIDTH)
    keys = np.empty((len(signed), CHUNKS, WIDTH), dtype=np.int64)
    number = np.arange(CHUNKS, dtype=np.int64) * WIDTH
    for left_out in range(WIDTH):
        key = np.broadcast_to(number + left_out, keys.shape[:2])
        for k in range(WIDTH):
            if k != left_out:
                key = (key << 16) | lanes[:, :, k]
        keys[:, :, left_out] = key
    return keys.reshape(len(signed), COMPONENTS)


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint16).reshape(-1, COMPONENTS)


def _sign(words: int):
    """Each text's number of shingles, a digest of their set and its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, signed, held, waiting = [], [], [], [], 0
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                prints.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest())
                held.append(s)
                waiting += len(s)
                if waiting > FLUSH:
                    signed.append(signatures(held))
                    held, waiting = [], 0
            rows = np.concatenate([*signed, signatures(held)])
            columns = [pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), pa.array([r.tobytes() for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "print", "signature"])

    return run


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = index_keys(_unpacked(batch.column(1)))
        ends = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * COMPONENTS)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], names=["u", "keys"])


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures are near enough."""
    for batch in batches:
        apart = (_unpacked(batch.column(2)) != _unpacked(batch.column(3))).sum(axis=1)
        yield batch.select([0, 1]).filter(pa.array(apart <= FARTHEST))


def _sketch(words: int):
    """The smallest shingles of each text, up to ``SKETCH`` of them, by their upper halves."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least = [(s[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(least, pa.binary())], names=["u", "k"])

    return run


def _padded(column: pa.Array) -> np.ndarray:
    """Sketches as rows of equal width, filled up with the largest number."""
    held = column.to_pylist()
    out = np.full((len(held), SKETCH), _FILL, dtype=np.uint32)
    out[np.arange(SKETCH) < np.array([len(k) // 4 for k in held])[:, None]] = np.frombuffer(b"".join(held), dtype=np.uint32)
    return out


def may_link(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether the sets behind two rows of sketches can be similar enough.

    Up to the smaller of two full sketches' ends, both sets are known in full.  Their
    similarity there strays from the true one by less than six standard deviations.
    """
    known = np.minimum(np.where(a[:, -1] < _FILL, a[:, -1], _FILL - 1), np.where(b[:, -1] < _FILL, b[:, -1], _FILL - 1))
    both = np.sort(np.concatenate([a, b], axis=1), axis=1)
    inside = both <= known[:, None]
    shared = ((both[:, 1:] == both[:, :-1]) & inside[:, 1:]).sum(axis=1)
    either = inside.sum(axis=1) - shared
    rate, full = percent / 100, (a[:, -1] < _FILL) | (b[:, -1] < _FILL)
    stray = np.where(full, 6 * np.sqrt(rate * (1 - rate) * either), 1)
    return shared + 1 >= rate * either - stray


def _across(percent: int):
    """Near pairs of different groups, from rows ``cell, number, u, held, n, s, k`` in order of their cell."""

    def pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        number, u, held, size = (rows.column(k).to_numpy() for k in range(1, 5))
        names, which = np.unique(held, return_inverse=True)
        if len(names) < 2:
            return
        signed, least = _unpacked(rows.column(5)), _padded(rows.column(6))
        few = np.flatnonzero(which != np.bincount(which).argmax())  # all but the largest group ask
        asks = np.zeros(len(u), dtype=bool)
        asks[few] = True
        for first in range(0, len(few), 64):
            ask = few[first : first + 64]
            fits = (held[ask][:, None] != held) & (~asks | (u[ask][:, None] > u))
            fits &= 100 * np.minimum(size[ask][:, None], size) >= percent * np.maximum(size[ask][:, None], size)
            a, b = np.nonzero(fits)
            a = ask[a]
            for lot in np.array_split(np.arange(len(a)), 1 + len(a) // 20_000):
                x, y = a[lot], b[lot]
                apart = signed[x] != signed[y]
                errors = apart.reshape(-1, CHUNKS, WIDTH)
                chunk = (errors.sum(axis=2) < 2).argmax(axis=1)  # of the keys they share only the first counts
                left_out = errors[np.arange(len(x)), chunk].argmax(axis=1)
                near = (apart.sum(axis=1) <= FARTHEST) & (number[x] == chunk * WIDTH + left_out)
                x, y = x[near], y[near]
                near = may_link(least[x], least[y], percent)
                yield u[x[near]], u[y[near]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                rest = table if rest is None else pa.concat_tables([rest, table])
            if rest is None or not len(rest):
                continue
            cells = rest.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist()]
            ends = [*cuts[1:], len(rest)] if batch is None else cuts[1:]
            found = [p for a, b in zip(cuts, ends) for p in pairs(rest.slice(a, b - a))]
            rest = rest.slice(ends[-1] if ends else 0)
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                both = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], names=["u", "v"])

    return run


def _compare(words: int, percent: int):
    """Linked pairs, from rows ``v, part, partner, doc_id, text`` in which each v comes before its partners."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, dtype=np.uint64)
        for batch in batches:
            links = []
            v, partner, doc = (batch.column(k).to_pylist() for k in (0, 2, 3))
            for i, s in enumerate(shingle_sets(batch.column(4), words)):
                if not partner[i]:
                    own = s
                    continue
                both = len(np.intersect1d(own, s, assume_unique=True))
                if both and 100 * both >= percent * (len(own) + len(s) - both):
                    links.append((doc[i], v[i]))
            u, v = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    return run


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int, staging: Staging) -> DataFrame:
    """Those of the pairs ``u, v`` whose full sets of shingles link.

    Rows stream past in order, so a task holds the set of one ``v`` and a batch of
    partners.  A ``v`` with very many partners is compared in several parts.
    """
    pairs = staging.save(pairs)
    many = staging.save(pairs.groupBy("v").agg(F.count("*").alias("n")).where(F.col("n") > RUN))
    parts = F.coalesce(F.ceil(F.col("n") / RUN), F.lit(1))
    dealt = pairs.join(many, "v", "left").select("v", F.pmod(F.xxhash64("u"), parts).alias("part"), "u")
    partners = dealt.select("v", "part", F.lit(True).alias("partner"), F.col("u").alias("doc_id"))
    owners = dealt.select("v", "part", F.lit(False).alias("partner"), F.col("v").alias("doc_id")).distinct()
    rows = texts.join(partners.unionByName(owners), "doc_id").select("v", "part", "partner", "doc_id", "text")
    rows = rows.repartition("v", "part").sortWithinPartitions("v", "part", "partner")
    return staging.save(rows.mapInArrow(_compare(words, percent), "u long, v long"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs``.

    Documents link when 100 times the shingles they share is at least ``percent``
    (80 or more) times those either has; ``component_id`` is the smallest doc_id
    reachable by links, and that document is kept.

    A null text, or one without words, has no shingles, links with nothing and is
    kept.  A text shorter than ``words`` words is one shingle.  Repeated rows link
    like any copies, and all rows of a kept doc_id are kept.  A row with a null
    doc_id has no component and is kept.  Other columns are ignored.
    """
    if percent < 80:
        raise ValueError("signatures of this length find links of 80 percent or more")
    staging = Staging(docs.sparkSession, "near-copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = staging.save(texts.mapInArrow(_sign(words), "doc_id long, n_shingles long, print binary, signature binary"))
    filled = marks.where("n_shingles > 0 and doc_id is not null")
    firsts = staging.save(
        filled.groupBy("print").agg(*[F.min(c).alias(c) for c in ("doc_id", "n_shingles", "signature")])
    )

    signed = firsts.select("doc_id", "signature")
    keyed = signed.mapInArrow(_index, "u long, keys array<long>").select("u", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("u").alias("v"), F.max("u").alias("w")).where("v < w").drop("w")
    near = staging.save(keyed.join(shared, "key"))
    stars = near.where("u <> v").select("u", "v").distinct()
    facts = firsts.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"), F.min("signature").alias("signature"))
    mine = facts.select(F.col("doc_id").alias("u"), F.col("n_shingles").alias("n"), F.col("signature").alias("s"))
    other = facts.select(F.col("doc_id").alias("v"), F.col("n_shingles").alias("m"), F.col("signature").alias("t"))
    alike = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
    stars = stars.join(mine, "u").join(other, "v").where(alike).select("u", "v", "s", "t").mapInArrow(_close, "u long, v long")
    links = confirmed(stars, texts, words, percent, staging)

    found = components(links, staging).select(F.col("node").alias("u"), "component")
    grouped = staging.save(near.select("key", "u").join(found, "u", "left").withColumn("held", F.coalesce("component", "u")).drop("component"))
    open_keys = staging.save(
        grouped.groupBy("key").agg(F.min("held").alias("low"), F.max("held").alias("high"), F.ceil(F.count("*") / RUN).alias("blocks"))
        .where("low < high").select("key", "blocks")
    )
    asked = grouped.join(open_keys, "key")
    wanted = asked.select(F.col("u").alias("doc_id")).distinct()
    least = staging.save(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sketch(words), "u long, k binary"))
    least = least.groupBy("u").agg(F.min("k").alias("k"))
    own = F.pmod(F.xxhash64("u"), F.col("blocks"))  # blocks of a very common key meet in pairs
    cell = F.xxhash64("key", F.least(own, F.col("other")), F.greatest(own, F.col("other")))
    asked = (
        asked.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(cell.alias("cell"), F.shiftright("key", 48).alias("number"), "u", "held")
        .join(mine, "u")
        .join(least, "u")
        .select("cell", "number", "u", "held", "n", "s", "k")
    )
    across = asked.repartition("cell").sortWithinPartitions("cell").mapInArrow(_across(percent), "u long, v long").distinct()
    links = links.unionByName(confirmed(across, texts, words, percent, staging))

    classes = firsts.join(components(links, staging).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "print", F.coalesce("component", "doc_id").alias("first")
    )
    linked = F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("first"))).otherwise(F.col("doc_id"))
    return (
        marks.join(classes, "print", "left")
        .select("doc_id", "n_shingles", linked.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
