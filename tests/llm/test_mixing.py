from pyspark.sql import functions as F

from tablesync.llm.mixing import mix_sources, repeat_rows
from tablesync.llm.staging import Staging


def shares(sizes, weights, goal, most):
    """Targets by lowering every overfull source to its limit, one pass after another."""
    target, full = {}, set()
    while True:
        rest = goal - sum(most * sizes[s] for s in full)
        open_ = [s for s in sizes if s not in full]
        target = {s: most * sizes[s] for s in full} | {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_targets_copies_and_reruns(spark):
    rows = [(i, "b c\td " * (i % 9), ["hot", "hot", "Z", "é", None, "tiny"][min(i % 7, 5)]) for i in range(3000)]
    rows += [(1, None, "empty"), (None, "x", "a"), (None, "x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("clash"))
    got = mix_sources(docs, Staging(spark, "test")).toPandas()
    assert len(got) == len(rows)
    sizes = {}
    for _, t, s in rows:
        sizes[s] = sizes.get(s, 0) + len((t or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shares(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    got["taken"] = got["size"] * got["copies"]
    assert got["copies"].max() <= 2
    for s, part in got.groupby(got["source"].where(got["source"].notna(), None), dropna=False):
        s = None if s != s else s
        assert part["source_size"].iloc[0] == sizes[s] and abs(part["target"].iloc[0] - want[s]) < 1e-6
        if sizes[s] > 1000:
            assert abs(part["taken"].sum() - want[s]) < 0.15 * want[s]
    again = mix_sources(docs.repartition(7), Staging(spark, "test"))
    assert repeat_rows(again).count() == got["copies"].sum()
    assert mix_sources(docs.limit(0), Staging(spark, "test")).count() == 0
