"""Overlap detection in type-2 histories, including a key that holds most versions."""

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from tablesync.operators.scd2 import END_OF_TIME, integrity_problems, overlapping_versions

SCHEMA = "sk bigint, first_name string, last_name string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current string"
T0 = dt.datetime(2020, 1, 1)


def _history(seed: int):
    rnd = random.Random(seed)
    rows, sk = [], 0
    keys = [("hot", "key")] * 6 + [("a", "b"), ("c", None), ("d", "e"), ("f", "g")]
    starts = collections.defaultdict(int)
    for _ in range(900):
        first, last = rnd.choice(keys)
        day = starts[(first, last)]
        length = rnd.choice([1, 1, 1, 2, 3])
        back = rnd.random() < 0.04
        start = day - 2 if back and day >= 2 else day
        if rnd.random() < 0.01:
            length = 0
        sk += 1
        rows.append((sk, first, last, T0 + dt.timedelta(days=start), T0 + dt.timedelta(days=start + length), "N"))
        starts[(first, last)] = day + max(length, 1)
    for (first, last), day in starts.items():
        sk += 1
        rows.append((sk, first, last, T0 + dt.timedelta(days=day), END_OF_TIME, "Y"))
    return rows


def _brute_overlaps(rows):
    hits = []
    for i, v in enumerate(rows):
        if v[1] is None or v[2] is None or not v[4] > v[3]:
            continue
        for j, w in enumerate(rows):
            if i != j and (w[1], w[2]) == (v[1], v[2]) and w[4] > w[3] and w[3] < v[4] and v[3] < w[4]:
                hits.append(v[0])
                break
    return sorted(hits)


def test_overlaps_match_brute_force_when_a_hot_key_spans_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for seed in (1, 2, 3):
            rows = _history(seed)
            df = spark.createDataFrame(rows, SCHEMA).repartition(5)
            spread = (
                df.orderBy("first_name", "last_name", "valid_from", "valid_to", "sk")
                .withColumn("_p", F.spark_partition_id())
                .where(F.col("first_name") == "hot")
                .select("_p").distinct().count()
            )
            assert spread > 1
            spans = df.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & (F.col("valid_to") > F.col("valid_from")))
            got = sorted(r["sk"] for r in overlapping_versions(spans, ["first_name", "last_name"]).collect())
            expected = _brute_overlaps(rows)
            assert expected, "the generated history should hold overlaps"
            assert got == expected
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_integrity_problems_lists_each_kind(spark):
    def day(n):
        return T0 + dt.timedelta(days=n)

    rows = [
        (1, "a", "b", day(0), day(5), "N"),
        (2, "a", "b", day(3), END_OF_TIME, "Y"),
        (3, "c", "d", day(0), day(2), "Y"),
        (4, "c", "d", day(2), END_OF_TIME, "Y"),
        (5, "e", "f", day(4), day(4), "N"),
        (6, None, "f", day(0), day(9), "N"),
        (7, None, "f", day(1), END_OF_TIME, "Y"),
    ]
    got = {(r["sk"], r["problem"]) for r in integrity_problems(spark.createDataFrame(rows, SCHEMA), ["first_name", "last_name"]).collect()}
    assert got == {
        (1, "overlap"), (2, "overlap"),
        (3, "flag_mismatch"), (3, "multiple_current"), (4, "multiple_current"),
        (5, "empty_interval"),
    }
