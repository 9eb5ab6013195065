"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier per bit scores a text's
byte trigrams by how much more often the languages with that bit set use them.
The language whose codeword loses least against all bit scores wins, so a few
wrong bits do no harm; two codewords that lose almost the same mark the text as
ambiguous.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.shingles import CHUNK_BYTES, text_bytes

BUCKETS = 1 << 15
UNKNOWN = "und"
TRAINING_DOCS = 20_000
"""About how many labelled documents of each language are used, picked by a hash."""

_BLANK = 32
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32


@dataclass(frozen=True)
class LanguageModel:
    """``languages`` and their ``codes`` of +1 and -1; ``weights`` per trigram bucket and bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    scale: np.ndarray


def codewords(count: int) -> np.ndarray:
    """A row of +1 and -1 per class; all splits for up to 5 classes, else the best of 50 random codes."""
    if count <= 5:
        splits = [bits for bits in itertools.product((1, -1), repeat=count) if bits[0] == 1 and -1 in bits]
        return np.array(splits, dtype=np.float32).reshape(len(splits), count).T
    rng, best = random.Random(0), (-1, None)
    width = 10 * count.bit_length()
    for _ in range(50):
        code = np.array([[rng.choice((1, -1)) for _ in range(width)] for _ in range(count)], dtype=np.float32)
        code = code[:, np.abs(code.sum(axis=0)) < count]
        apart = ((code @ code.T) - 2 * code.shape[1] * np.eye(count)).max()
        best = max(best, (code.shape[1] - apart, code.tolist()))
    return np.array(best[1], dtype=np.float32)


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first one's number, all trigram buckets and each text's start in them."""
    raw, bounds = text_bytes(texts)
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES // 2, side="right")) - 1)
        part = _FOLD[raw[bounds[first] : bounds[last]]]
        second, third = np.full_like(part, _BLANK), np.full_like(part, _BLANK)
        second[:-1], third[:-2] = part[1:], part[2:]
        final = bounds[first + 1 : last + 1][np.diff(bounds[first : last + 1]) > 0] - bounds[first] - 1
        second[final] = third[final] = third[final - 1] = _BLANK  # a text is followed by blanks, not by the next text
        grams = part * np.uint32(0x9E3779B1) + second * np.uint32(0x85EBCA77) + third * np.uint32(0xC2B2AE3D)
        yield first, (grams * np.uint32(0x27D4EB2F)) >> np.uint32(17), bounds[first : last + 1] - bounds[first]
        first = last


def train(docs: DataFrame, labels: Column) -> LanguageModel:
    """Learn from ``text`` and the language in ``labels``; rows with a null in either are skipped."""
    rows = docs.select(labels.cast("string").alias("lang"), F.col("text"), F.xxhash64("text").alias("pick"))
    rows = rows.where("lang is not null and text is not null")
    held = sorted((r["lang"], r["n"]) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect())
    names = [name for name, _ in held]
    if not names:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros(0))
    chance = F.create_map(*[F.lit(x) for name, n in held for x in (name, min(1.0, TRAINING_DOCS / n))])
    picked = rows.where(F.pmod("pick", F.lit(1 << 20)) < chance[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), BUCKETS), dtype=np.int64)
        for batch in batches:
            which = np.array([names.index(x) for x in batch.column(0).to_pylist()])
            for first, grams, ends in _trigrams(batch.column(1)):
                whose = np.repeat(which[first : first + len(ends) - 1], np.diff(ends))
                sums += np.bincount(whose * BUCKETS + grams, minlength=sums.size).reshape(sums.shape)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["at", "n"])

    sums = np.zeros(len(names) * BUCKETS)
    for at, n in picked.select("lang", "text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        sums[at] = n
    rates = sums.reshape(len(names), BUCKETS) + 0.5
    rates /= rates.sum(axis=1, keepdims=True)
    codes = codewords(len(names))
    set_, unset = (codes.T > 0) @ rates, (codes.T < 0) @ rates
    with np.errstate(divide="ignore", invalid="ignore"):
        sizes = (codes > 0).sum(axis=0)[:, None], (codes < 0).sum(axis=0)[:, None]
        weights = (np.log(set_ / sizes[0]) - np.log(unset / sizes[1])).astype(np.float32)
    scale = np.abs(rates @ weights.T).mean(axis=0)
    return LanguageModel(names, codes, np.ascontiguousarray(weights.T), np.maximum(scale, 1e-9))


def predict(texts: pa.Array, model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score from 0 to 1 and whether the two best languages are almost even."""
    n, k = len(texts), len(model.languages)
    known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not k:
        return [UNKNOWN] * n, np.zeros(n), np.zeros(n, dtype=bool)
    margins = np.zeros((n, codes_width := model.codes.shape[1]))
    for first, grams, ends in _trigrams(texts):
        filled = np.flatnonzero(np.diff(ends))
        if len(filled) and codes_width:
            sums = np.add.reduceat(model.weights[grams], ends[filled], axis=0)
            margins[first + filled] = sums / np.diff(ends)[filled, None]
    agree = np.clip(margins / model.scale, -3, 3) if codes_width else margins
    loss = np.exp(-agree[:, None, :] * model.codes[None]).sum(axis=2) / max(1, codes_width)
    odds = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
    odds /= odds.sum(axis=1, keepdims=True)
    best = odds.argmax(axis=1)
    odds = odds.round(9)  # the last bits may depend on a text's place in its batch
    score = np.where(known, odds.max(axis=1), 0.0)
    second = np.sort(odds, axis=1)[:, -2] if k > 1 else np.zeros(n)
    names = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, known)]
    return names, score, known & (score - second < 0.02)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of ``docs`` with ``lang_pred, score, ambiguous``.

    A row's own ``text`` alone decides, wherever the row stands.  A null text or one without a letter is ``und`` with
    score 0.  Columns of ``docs`` with the names of the added ones are replaced.
    """
    added = ["lang_pred", "score", "ambiguous"]
    docs = docs.drop(*added)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def found(texts: pa.Array) -> pa.Array:
        names, score, ambiguous = predict(texts, sent.value)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(ambiguous)], names=added)

    return docs.withColumn("_found", found(F.col("text").cast("string"))).select(*docs.columns, "_found.*")
