import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from tablesync.llm import resampling
from tablesync.llm.resampling import rank_by_score, resample
from tablesync.llm.staging import Staging


def plain(rows, wanted, percent, least, buckets):
    """The draw by loops over all texts."""

    def features(text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        found = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
        return len(words), [zlib.crc32(f.encode()) % buckets for f in found]

    own = [(doc, *features(text)) for doc, text in rows]
    s, t = [0] * buckets, [0] * buckets
    for counts, found in ((s, [f for *_, f in own]), (t, [features(x)[1] for x in wanted])):
        for bucket in (b for f in found for b in f):
            counts[bucket] += 1
    gain = [math.floor(1000 * math.log((y + 1) * (sum(s) + buckets) / ((x + 1) * (sum(t) + buckets)))) for x, y in zip(s, t)]
    out, able = {}, []
    for doc, words, found in own:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [doc, len(found), weight, score, None]
        if words >= least:
            able.append((-score, doc))
    for rank, (_, doc) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        out[doc][4] = rank
    return sorted(map(tuple, out.values()))


def made_up(rng, n):
    words = ["Tea", "tea", "é", "É", "x1", "日本", "under_score", "it's", "🙂", "A-b", "zz", "rain"]
    return [rng.choice([" ", "\n", ", "]).join(rng.choices(words, k=rng.choice([0, 1, 2, 7, 30, 90]))) for _ in range(n)]


def test_draw_equals_a_plain_one(spark):
    rng = random.Random(8)
    rows = list(enumerate([None, "", "...", *made_up(rng, 400), "long tea " * 50_000]))
    wanted = ["tea rain", None, *made_up(rng, 9)[:4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("clash"))
    target = spark.createDataFrame([(w,) for w in wanted], "text string")
    for percent, least, buckets in ((25, 20, 10_000), (100, 1, 7)):
        got = resample(docs, target, Staging(spark, "test"), percent, least, buckets)
        assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
        assert sorted(map(tuple, got.collect())) == plain(rows, wanted, percent, least, buckets)


def test_ranks_with_ties_over_many_segments(spark, monkeypatch):
    monkeypatch.setattr(resampling, "SEGMENT_ROWS", 50)
    monkeypatch.setattr(resampling, "SAMPLES", 300)
    rng = random.Random(2)
    rows = [(i * 7919 % 5003 - 900, rng.choice([-5, 0, 3, 3, 3, 3, 10**12])) for i in range(3000)]
    ranked = rank_by_score(spark.createDataFrame(rows, "doc_id long, score long").repartition(7), Staging(spark, "test"))
    got = [(r["doc_id"], r["score"]) for r in sorted(ranked.collect(), key=lambda r: r["rank"])]
    assert got == sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 3001))


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id long, text string")
    got = resample(docs, docs, Staging(spark, "test"), 100, 1).collect()
    assert sorted((str(r["doc_id"]), r["n_features"], str(r["rank"])) for r in got) == [("1", 3, "1"), ("1", 3, "2"), ("2", 0, "None"), ("None", 3, "None")]
    assert resample(docs.limit(0), docs.limit(0), Staging(spark, "test")).count() == 0
