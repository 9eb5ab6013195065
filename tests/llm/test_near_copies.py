import itertools

import numpy as np
import pytest
from copies import brute, made_up_texts
from pyspark.sql import functions as F

from tablesync.llm import near_copies as module
from tablesync.llm.near_copies import CHUNKS, COMPONENTS, FARTHEST, index_keys, near_copies, signatures


def expected(rows, words, percent):
    return {(doc, n, first, doc == first) for doc, n, first in brute(rows, words, percent)}


@pytest.mark.parametrize("run", [2_000, 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, run):
    monkeypatch.setattr(module, "RUN", run)  # 3: common keys and texts are compared in blocks
    for seed, words, percent in ((1, 4, 80), (2, 5, 85)):
        rows = made_up_texts(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_shingles", F.lit("clash"))
        assert {tuple(r) for r in near_copies(docs, words, percent).collect()} == expected(rows, words, percent)


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(4)
    one = rng.integers(0, 1 << 16, (300, COMPONENTS)).astype(np.uint16)
    other = one.copy()
    for row in other:
        row[rng.choice(COMPONENTS, FARTHEST, replace=False)] ^= 1
    other[0] = one[0]
    other[0].reshape(CHUNKS, -1)[:, :2] ^= 1  # two errors in every chunk, one more than allowed in all
    shared = [bool(set(a.tolist()) & set(b.tolist())) for a, b in zip(index_keys(one), index_keys(other))]
    assert shared == [False] + [True] * 299


def test_components_differ_as_often_as_sets_do():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 1 << 63, 1000).astype(np.uint64)) for _ in range(200)]
    edited = [np.concatenate([s[:800], rng.integers(0, 1 << 63, 200).astype(np.uint64)]) for s in sets]
    apart = (signatures(sets) != signatures(edited)).mean()
    assert abs(apart - (1 - 800 / 1200)) < 0.02
    assert (signatures([sets[0], sets[0][:0]])[1] == 0).all()


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e"), (2, "x"), (3, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, near_copies(docs, 4).collect()), key=str) == [
        (1, 2, 1, True), (1, 2, 1, True), (2, 1, 2, True), (3, 0, 3, True), (None, 0, None, True), (None, 2, None, True)
    ]
    assert near_copies(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        near_copies(docs, percent=70)


def test_a_long_chain_and_a_very_long_text(spark):
    words = [f"w{i}" for i in range(400)]
    chain = [" ".join(words[i * 4 : i * 4 + 100]) for i in range(60)]  # neighbours overlap, the ends do not
    long = " ".join(f"{a}{b}" for a, b in itertools.product("abcdefgh", range(20_000)))
    rows = list(enumerate([*chain, long, long + " more"]))
    got = {r["doc_id"]: r["component_id"] for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(got[i] for i in range(60)) == {0} and got[60] == got[61] == 60
