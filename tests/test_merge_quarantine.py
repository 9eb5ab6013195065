"""Merges whose source holds two different rows for a key.  The rows are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tablesync import fingerprint, merge_table, sync_table
from tablesync.functions.compare import fold_case_rtrim

TRACKED = ["name", "email"]


def rows(spark, data, columns="sk long, name string, email string"):
    return spark.createDataFrame(data, columns)


@pytest.mark.parametrize("on_missing", ["delete", "flag"])
@pytest.mark.parametrize("in_target", [False, True])
def test_ambiguous_key_adds_no_row(spark, on_missing, in_target):
    source = rows(spark, [(1, "a", "b"), (2, "x", "1"), (2, "x", "2")])
    held = [(1, "a", "b", "I")] + ([(2, "old", "row", "I")] if in_target else [])
    target = rows(spark, held, "sk long, name string, email string, status string")
    result = merge_table(source, target, "sk", TRACKED, on_missing=on_missing)
    assert sorted(map(tuple, result.target.collect())) == held
    assert result.changes.count() == 0 and result.quarantine.count() == 2


def test_ambiguous_key_is_left_out_of_a_first_load(spark):
    source = rows(spark, [(1, "a", "b"), (2, "x", "1"), (2, "x", "2")])
    assert [tuple(r) for r in merge_table(source, None, "sk", TRACKED).target.collect()] == [(1, "a", "b", "I")]


def test_every_merge_stores_fresh_fingerprints(spark):
    source = rows(spark, [(1, "a", "new"), (2, "c", "d"), (3, "e", None)])
    target = rows(spark, [(1, "a", "b", "I", "stale"), (2, "c", "d", "I", None)], "sk long, name string, email string, status string, fp string")
    loaded = merge_table(source, target, "sk", TRACKED, fingerprint_col="fp").target
    right = fingerprint([F.col(c) for c in ["sk", *TRACKED]])
    assert {r["sk"]: r["ok"] for r in loaded.select("sk", (F.col("fp") == right).alias("ok")).collect()} == {1: True, 2: None, 3: True}
    again = merge_table(source, loaded, "sk", TRACKED, compare="stored_checksum", fingerprint_col="fp")
    assert again.changes.count() == 0


def test_only_trailing_spaces_fold(spark):
    texts = spark.createDataFrame([("Ab  ",), ("Ab \n",), ("Ab\n",), ("Ab\t",)], "t string")
    assert [r[0] for r in texts.select(fold_case_rtrim(F.col("t"))).collect()] == ["ab", "ab \n", "ab\n", "ab\t"]


def test_few_ambiguous_keys_need_no_shuffle_of_the_source(spark):
    source = spark.createDataFrame([(1, "a", "x"), (2, "a", "y"), (3, "b", "z")], "sk long, name string, email string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # so that only the load itself can choose
    try:
        result = sync_table(source, None, ["name"], ["name", "email"])
        plan = result.quarantine._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert sorted(r["sk"] for r in result.quarantine.collect()) == [1, 2]
        result.release()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
