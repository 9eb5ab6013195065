"""Pack documents into as few training sequences of a fixed length as possible.

Pieces are dealt into partitions of a bounded number, and each partition is
packed by best-fit decreasing.  Dual feasible functions give a number of
sequences that no packing of the partition can beat, and another for the whole
corpus.  While the corpus takes more than its own, the partitions that miss theirs
(or all, if none does) pool what lies in their unfilled sequences, deal it anew
and pack again, until a turn saves no sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.staging import Staging
from tablesync.llm.tokens import TextEncoder, encode_documents

PARTITION_PIECES = 50_000
"""Pieces that one task packs at first, on average."""

def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode documents and cut those longer than ``capacity`` into full pieces.

    Returns ``doc_id, piece, start, length, ids``, with ids as little-endian
    unsigned 32-bit integers.  Only a document's first piece can be shorter than
    the rest.  A null text is empty, so its one piece holds only ``end_id``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = TextEncoder(tokenizer)
        for batch in batches:
            at = 0
            for ids, ends in encode_documents(tool, batch.column(1), end_id):
                raw, rows = ids.astype("<u4").tobytes(), []
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    cuts = [0, *range((b - a) % capacity or min(capacity, b - a), b - a + 1, capacity)]
                    for piece, (x, y) in enumerate(zip(cuts[:-1], cuts[1:])):
                        rows.append((at, piece, x, y - x, raw[4 * (a + x) : 4 * (a + y)]))
                    at += 1
                doc, *columns = map(list, zip(*rows))
                kinds = pa.int32(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc)), *map(pa.array, columns, kinds)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-fit decreasing: each length's sequence, numbered from 0, and its place there."""
    order = np.argsort(-lengths, kind="stable")
    bins, places = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit f is set while a sequence has f places left
    count = 0
    for i, n in zip(order.tolist(), lengths[order].tolist()):
        fits = filled >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                filled ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[i], places[i] = chosen, capacity - room
        if room > n:
            if not open_bins[room - n]:
                filled |= 1 << (room - n)
            open_bins[room - n].append(chosen)
    return bins, places


def fewest_sequences(held: np.ndarray, capacity: int) -> int:
    """A number of sequences that every packing of ``held[n]`` pieces of each length n needs.

    Each dual feasible function maps lengths so that what fits one sequence still
    adds up to one at most; the mapped sum, rounded up, is a bound.
    """
    held = held.astype(np.int64)
    size = np.arange(capacity + 1)
    count, total = np.cumsum(held), np.cumsum(held * size)
    best = -(-int(total[-1]) // capacity)
    small = np.arange(1, capacity // 2 + 1)  # drop lengths below it and round up those that leave less than it
    mapped = capacity * (count[-1] - count[capacity - small]) + total[capacity - small] - total[small - 1]
    best = max(best, int(np.max(-(-mapped // capacity), initial=0)))
    for k in range(1, 21):  # round down to k-ths, but for exact multiples of a (k + 1)-th
        exact = (k + 1) * size % capacity == 0
        scaled = np.where(exact, (k + 1) * size * k, (k + 1) * size // capacity * capacity * (k + 1))
        best = max(best, -(-int((held * scaled).sum()) // (capacity * k * (k + 1))))
    return best


def pack(pieces: DataFrame, capacity: int, staging: Staging) -> DataFrame:
    """Give every row of ``pieces`` a ``sequence_id`` and an ``offset`` there.

    ``length`` must be from 1 to ``capacity``.  All other columns are kept.  The
    offsets of a sequence have no gaps.  Which of equally long pieces goes where
    does not matter to the number of sequences.
    """
    rows = staging.save(pieces)
    names = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    out_schema = f"{kept}, sequence_id long, offset long, deal int, least long"

    def run(part: pd.DataFrame) -> pd.DataFrame:
        lengths = part["length"].to_numpy(dtype=np.int64)
        bins, places = best_fit(lengths, capacity)
        deal = int(part["deal"].iloc[0])
        return part[names].assign(
            sequence_id=(deal << 32) + bins, offset=places, deal=deal, least=fewest_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        )

    def deal(these: DataFrame, first: int, turn: int) -> tuple[DataFrame, DataFrame]:
        """Pack rows in new partitions numbered from ``first``; also each one's number of sequences and bound."""
        count = max(1, -(-these.count() // (PARTITION_PIECES * min(turn + 1, 4))))
        number = F.pmod(F.xxhash64(F.lit(turn), *[F.col(c) for c in names]), F.lit(count)) + first
        packed = staging.save(these.select(*names).withColumn("deal", number.cast("int")).groupBy("deal").applyInPandas(run, out_schema))
        return packed, staging.save(packed.groupBy("deal").agg(F.count_distinct("sequence_id").alias("used"), F.first("least").alias("own")))

    def total(sizes: DataFrame) -> tuple[int, int]:
        """Sequences of all partitions, and the number to give the next one."""
        used, last = sizes.agg(F.sum("used"), F.max("deal")).first()
        return used or 0, (last or 0) + 1

    packed, sizes = deal(rows, 0, 0)
    held = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in rows.groupBy("length").count().collect():
        held[length] = count
    least, turn = fewest_sequences(held, capacity), 0
    used, dealt = total(sizes)
    while used > least and sizes.count() > 1:
        turn += 1
        gaps = sizes.where("used > own").select("deal")
        gaps = gaps if gaps.count() > 1 else sizes.select("deal")
        open_ = packed.join(gaps, "deal", "left_semi").groupBy("sequence_id").agg(F.sum("length").alias("held"))
        open_ = staging.save(open_.where(F.col("held") < capacity).select("sequence_id"))
        again, fresh = deal(packed.join(open_, "sequence_id", "left_semi"), dealt, turn)
        saved = open_.count() - total(fresh)[0]
        if saved <= 0:
            break
        packed = staging.save(packed.join(open_, "sequence_id", "left_anti").unionByName(again))
        sizes = staging.save(sizes.join(gaps, "deal", "left_anti").unionByName(fresh))
        used, dealt = used - saved, total(fresh)[1]
    return packed.drop("deal", "least")
