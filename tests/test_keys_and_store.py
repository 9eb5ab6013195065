"""Surrogate keys are consecutive and independent of partitioning; versions publish whole."""

from pyspark.sql import functions as F

from tablesync.operators.keys import assign_keys
from tablesync.sources.store import VersionStore


def test_keys_consecutive_and_partition_independent(spark):
    base = spark.range(0, 5000).select((F.col("id") % 997).alias("a"), (F.col("id") * 7 % 13).cast("string").alias("b"))
    base = base.union(spark.createDataFrame([(None, None), (None, "x")], "a bigint, b string"))
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    one = assign_keys(base.repartition(1), order, start=100, name="k")
    many = assign_keys(base.repartition(7, "b"), order, start=100, name="k")
    a = sorted((r["k"], r["a"], r["b"]) for r in one.collect())
    b = sorted((r["k"], r["a"], r["b"]) for r in many.collect())
    assert [k for k, _, _ in a] == list(range(101, 101 + base.count()))
    assert a == b
    assert a[0][1] is None and a[0][2] is None


def test_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "a int")
    assert assign_keys(empty, ["a"], start=5).count() == 0


def test_store_publish_stop_resume(spark, scratch):
    store = VersionStore(spark, f"{scratch}/target")
    assert store.latest() is None
    store.publish(1, {"target": spark.createDataFrame([(1,)], "x int")}, meta={"high_water": 1})
    attempt = store.begin(2)
    store.write(attempt, "target", spark.createDataFrame([(2,)], "x int"))
    latest = store.latest()
    assert latest.version == 1 and latest.meta == {"high_water": 1}
    assert [r[0] for r in store.read("target").collect()] == [1]
    store.publish(2, {"target": spark.createDataFrame([(3,)], "x int")})
    store.publish(2, {"target": spark.createDataFrame([(3,)], "x int")})
    assert store.latest().version == 2
    assert [r[0] for r in store.read("target").collect()] == [3]
    assert [c.version for c in store.history()] == [1, 2]
    assert [r[0] for r in store.read("target", store.latest(at_most=1)).collect()] == [1]


def test_store_reads_parts_with_their_written_schema(spark, scratch):
    import datetime as dt
    import decimal

    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 4, 2, 0), decimal.Decimal("1.50"), None)],
        "sk bigint, at timestamp_ntz, amount decimal(9,2), note string",
    )
    store = VersionStore(spark, f"{scratch}/typed")
    store.publish(1, {"target": df, "empty": df.limit(0)})
    assert store.read("target").schema == df.schema
    assert store.read("empty").schema == df.schema
    assert store.read("target").collect() == df.collect()

    attempt = store.begin(2)
    df.write.parquet(f"{attempt}/target")
    store.commit(2, attempt)
    assert store.read("target").collect() == df.collect()
