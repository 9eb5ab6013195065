import numpy as np
from copies import brute, made_up_texts
from pyspark.sql import functions as F

from tablesync.llm.jaccard_join import _candidates, jaccard_groups, range_keys
from tablesync.llm.staging import Staging


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    for seed, words, percent in ((1, 3, 90), (2, 5, 80)):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("clash"))
        assert {tuple(r) for r in jaccard_groups(docs, words, percent).collect()} == brute(rows, words, percent)


def test_large_groups_are_searched_in_blocks_with_the_same_result(spark, monkeypatch):
    monkeypatch.setattr("tablesync.llm.jaccard_join.UNIT_SHINGLES", 400)
    rows = made_up_texts(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in jaccard_groups(docs, 3, 80).collect()} == brute(rows, 3, 80)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "x")], "doc_id long, text string")
    assert sorted(map(tuple, jaccard_groups(docs, 3, 90).collect()), key=str) == [
        (1, 2, 1), (1, 2, 1), (2, 1, 2), (None, 2, None)
    ]
    assert jaccard_groups(docs.limit(0), 3, 90).count() == 0


def test_linked_sets_hold_enough_common_keys():
    rng = np.random.default_rng(5)
    for percent in (60, 80, 90):
        for size in [*range(2, 40), 100, 350, 2_000]:
            a = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
            gone = rng.integers(0, size * (100 - percent) // 100 + 1)
            new = rng.integers(0, 1 << 64, (100 * (size - gone)) // percent - size, dtype=np.uint64)
            b = np.unique(np.concatenate([a[gone:], new]))
            both = len(np.intersect1d(a, b))
            if len(a) == len(b) == both:
                continue
            assert both * 100 >= percent * (len(a) + len(b) - both)
            steps = [[(need, set(keys.tolist())) for need, keys in range_keys(s, percent)] for s in (a, b)]
            assert any(len(x & y) >= max(n, m) for n, x in steps[0] for m, y in steps[1])


def test_a_passage_in_many_texts_makes_few_candidates():
    # the texts are random numbers made up for the test
    rng = np.random.default_rng(6)
    passage = rng.integers(0, 1 << 64, 60, dtype=np.uint64)
    sets = [np.unique(np.concatenate([passage, rng.integers(0, 1 << 64, 240, dtype=np.uint64)])) for _ in range(30)]
    held = [(i, step, need, keys) for i, s in enumerate(sets) for step, (need, keys) in enumerate(range_keys(s, 80))]
    values, counts = np.unique(np.concatenate([keys for *_, keys in held]), return_counts=True)
    assert (counts > 1).any()
    common = values[counts > 1]
    assert sum(np.isin(keys, common).sum() >= need for *_, need, keys in held) < len(held) / 2


def test_repeated_rows_of_one_set_are_no_candidates(spark):
    rows = [(7, 2, k) for k in (1, 2, 3)] * 3 + [(n, 2, k) for n in (4, 9) for k in (5, 6)]
    found = _candidates(spark.createDataFrame(rows, "node long, need int, key long"), Staging(spark, "test"))
    assert [tuple(r) for r in found.collect()] == [(9, 4)]


def test_a_key_that_all_candidates_hold_does_not_join_their_groups(spark):
    rows = [(n, 2, k) for n in range(1, 9) for k in (0, 1 + (n - 1) // 2)]
    found = _candidates(spark.createDataFrame(rows, "node long, need int, key long"), Staging(spark, "test"))
    assert {tuple(r) for r in found.collect()} == {(2, 1), (4, 3), (6, 5), (8, 7)}
