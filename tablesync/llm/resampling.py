"""Draw the documents of a corpus that look most like a target collection.

Texts are seen as counts of words and word pairs, hashed into buckets.  A bucket's
gain tells how much more often the target uses it, and a document's weight is the
mean gain of its features, read from one array.  Noise from a hash of the doc_id
turns the highest scores into a weighted draw without replacement.

Ranks come from parallel sorting by regular sampling: every partition is sorted on
its own, rows at regular places of these runs give the splitters, the segments
between splitters are exchanged and merged, and counts of the segments before give
each row its exact rank.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.staging import Staging
from tablesync.llm.text import lower_ascii

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""What parts words: all ASCII but digits and lower-case letters."""

SAMPLES = 50_000
"""Rows at regular places of the sorted runs from which splitters are taken, about."""

SEGMENT_ROWS = 1_000_000
"""Rows of one segment, about."""


def _numbers(values: list[int]) -> Column:
    """A constant array of integers."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def feature_buckets(text: Column, buckets: int) -> Column:
    """Bucket of every word and of every pair of neighbouring words; null has none."""
    plain = lower_ascii(F.coalesce(text, F.lit("")))

    def bucket(feature: Column) -> Column:
        return (F.crc32(feature) % buckets).cast("int")

    def both(words: Column) -> Column:
        rest = F.greatest(F.size(words) - 1, F.lit(0))
        pairs = F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), lambda a, b: bucket(F.concat(a, F.lit(" "), b)))
        return F.concat(F.transform(words, bucket), pairs)

    words = F.filter(F.split(plain, BETWEEN), lambda w: w != "")
    return F.transform(F.array(words), both)[0]  # a one-element array names the words, so that they are split once


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the ``features`` of all rows."""
    counts = np.zeros(buckets)
    for bucket, n in featured.select(F.explode("features").alias("b")).groupBy("b").count().collect():
        counts[bucket] = n
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousandths of the log ratio of smoothed bucket rates, target over source, floored."""
    n = len(source)
    ratios = (target + 1) * (source.sum() + n) / ((source + 1) * (target.sum() + n))
    return [math.floor(1000 * math.log(r)) for r in ratios.tolist()]


def _order_key(score: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Sixteen bytes per row that ascend as scores fall and, at equal scores, as ids rise."""
    key = np.empty((len(score), 2), dtype=">u8")
    key[:, 0] = (-score).astype(np.uint64) + np.uint64(1 << 63)
    key[:, 1] = doc_id.astype(np.uint64) + np.uint64(1 << 63)
    return key.view("S16").ravel()


def rank_by_score(rows: DataFrame, staging: Staging) -> DataFrame:
    """``rows`` with ``rank``: 1 for the highest ``score``, ties to the smaller ``doc_id``.

    Both columns are non-null long integers.
    """
    order = [F.desc("score"), F.asc("doc_id")]
    runs = staging.save(rows.sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    total = runs.count()
    place = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))  # within the run
    regular = runs.where(place % max(1, total // SAMPLES) == 0).select("score", "doc_id").toPandas()
    samples = np.sort(_order_key(regular["score"].to_numpy(np.int64), regular["doc_id"].to_numpy(np.int64)))
    parts = max(int(staging.spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SEGMENT_ROWS))
    splitters = samples[np.arange(1, parts) * len(samples) // parts] if len(samples) else samples

    @F.pandas_udf("int")
    def segment(score: pd.Series, doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, _order_key(score.to_numpy(), doc_id.to_numpy()), side="right"))

    dealt = staging.save(runs.drop("place").withColumn("segment", segment("score", "doc_id")))
    sizes = np.zeros(parts, dtype=np.int64)
    for number, n in dealt.groupBy("segment").count().collect():
        sizes[number] = n
    before = _numbers((np.cumsum(sizes) - sizes).tolist())
    merged = F.row_number().over(Window.partitionBy("segment").orderBy(*order))
    return dealt.withColumn("rank", F.get(before, F.col("segment")) + merged).drop("segment")


def resample(
    docs: DataFrame, target: DataFrame, staging: Staging, percent: int = 25, least_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    Of the documents with ``least_words`` words or more, the ``percent`` with the
    highest scores are drawn and ranked from 1; others have a null rank.  Null and
    empty texts have no features and weight 0.  Rows without a doc_id get no score
    and are never drawn.  Repeated rows score alike and take ranks one after another.
    Other columns are ignored.
    """
    featured = staging.save(docs.select(F.col("doc_id").cast("long").alias("doc_id"), feature_buckets(F.col("text").cast("string"), buckets).alias("features")))
    wanted = target.select(feature_buckets(F.col("text").cast("string"), buckets).alias("features"))
    gain = _numbers(gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets)))
    n = F.size("features").cast("long")
    total = F.aggregate("features", F.lit(0).cast("long"), lambda a, b: a + F.get(gain, b))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    weighed = featured.select("doc_id", n.alias("n_features"), F.when(n > 0, F.floor(total / n)).otherwise(0).cast("long").alias("weight"))
    scored = staging.save(weighed.withColumn("score", F.col("weight") + noise))
    eligible = F.col("doc_id").isNotNull() & (F.col("n_features") >= 2 * least_words - 1)  # n words make n - 1 pairs
    drawn = scored.where(eligible).count() * percent // 100
    ranked = rank_by_score(scored.where(eligible), staging)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long")))
