import numpy as np
import pytest

from tablesync.llm import vantage
from tablesync.llm.vantage import nearest_by_product

SCHEMA = "vec_id long, embedding array<double>"


def brute(rows, queries, count):
    """``query, rank, neighbour`` with products summed in order, ties to the smaller id."""
    out = []
    for q, v in queries.items():
        near = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in rows.items() if i != q)
        out += [(q, r + 1, i) for r, (_, i) in enumerate(near[:count])]
    return sorted(out)


def clustered(rng, n, scale=1.0):
    centres = rng.normal(size=(12, 8))
    return {i: (scale * (centres[i % 12] + 0.3 * rng.normal(size=8))).tolist() for i in range(n)}


@pytest.fixture
def small_shards(monkeypatch):
    monkeypatch.setattr(vantage, "SHARD_VECTORS", 300)
    monkeypatch.setattr(vantage, "QUERY_BLOCK", 17)


def test_exact_with_factor_one_and_good_recall_above(spark, small_shards):
    rows = clustered(np.random.default_rng(1), 900)
    rows |= {i: rows[5] for i in range(900, 1100)}  # repeated vectors tie
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (2020, [float("inf")] * 8), (None, [1.0] * 8)]
    odd += [(5, rows[5]), (2040, [1.0, 2.0]), (2041, [3.0, 1.0])]  # sent twice; of another length
    df = spark.createDataFrame([*rows.items(), *odd], SCHEMA)
    queries = df.where("vec_id % 20 = 0")
    want = brute(rows, {i: v for i, v in rows.items() if i % 20 == 0}, 7)
    got = nearest_by_product(df, queries, 7, leaf=20).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == sorted([*want, (2040, 1, 2041)])
    assert all(r["score"] == pytest.approx(np.dot(rows[r["query_id"]], rows[r["vec_id"]])) for r in got if r["query_id"] < 2000)
    recall = []
    for factor in (1.5, 4):
        some = {(r["query_id"], r["vec_id"]) for r in nearest_by_product(df, queries, 7, factor=factor, leaf=20).collect()}
        recall.append(len(some & {(q, i) for q, _, i in want}) / len(want))
    assert recall[0] > 0.9 and 0.2 < recall[1] < 1, recall
    assert nearest_by_product(df.limit(0), queries).count() == 0
    assert nearest_by_product(df.where("vec_id < 3"), df.where("vec_id = 0"), 20).count() == 2


@pytest.mark.parametrize("scales", [[1e-9], [1e9], [1e-9, 1.0, 1e9]])
def test_any_scale_of_components(spark, small_shards, scales):
    rng = np.random.default_rng(3)
    rows = {i: v for k, scale in enumerate(scales) for i, v in ((3 * j + k, v) for j, v in clustered(rng, 250, scale).items())}
    df = spark.createDataFrame([*rows.items()], SCHEMA)
    got = nearest_by_product(df, df.where("vec_id % 20 = 0"), 150, leaf=20).collect()
    want = brute(rows, {i: v for i, v in rows.items() if i % 20 == 0}, 150)
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in got) == want
