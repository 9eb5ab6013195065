"""Snapshot reads check the stored schema against the declared one."""

import datetime as dt

import pytest

from tablesync.sources.snapshot import SNAPSHOT_SCHEMA, latest_load, read_checked, read_snapshot


def _write(spark, path, ddl, rows):
    spark.createDataFrame(rows, ddl).write.parquet(path)


def test_read_snapshot_takes_latest_load_as_stored(spark, scratch):
    path = f"{scratch}/snap"
    ts = dt.datetime(2026, 1, 1)
    # Made-up contact rows, one repeated, one with a padded name.
    _write(spark, path, "load_no int, sk bigint, first_name string, last_name string, email string, extracted_at timestamp_ntz",
           [(1, 1, "A", "B", "a@x", ts), (2, 1, "A ", "B", "a@x", ts), (2, 1, "A ", "B", "a@x", ts), (2, 2, None, None, None, ts)])
    rows = read_snapshot(spark, path).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(1, "A ", "B", "a@x"), (1, "A ", "B", "a@x"), (2, None, None, None)], key=str)
    assert latest_load(read_checked(spark, path, SNAPSHOT_SCHEMA)) == 2


def test_missing_column_fails(spark, scratch):
    path = f"{scratch}/missing"
    _write(spark, path, "load_no int, sk bigint, first_name string, last_name string, extracted_at timestamp_ntz",
           [(1, 1, "A", "B", dt.datetime(2026, 1, 1))])
    with pytest.raises(ValueError, match="missing column email"):
        read_checked(spark, path, SNAPSHOT_SCHEMA)


def test_mistyped_column_fails(spark, scratch):
    path = f"{scratch}/mistyped"
    _write(spark, path, "load_no string, sk bigint, first_name string, last_name string, email string, extracted_at timestamp_ntz",
           [("1", 1, "A", "B", "a@x", dt.datetime(2026, 1, 1))])
    with pytest.raises(ValueError, match="column load_no is string"):
        read_checked(spark, path, SNAPSHOT_SCHEMA)
