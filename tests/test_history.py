"""Histories built, repaired and traced on small tables made up for the tests."""

import datetime as dt

from tablesync.operators.history import attribute_changes, repair_history, versions_at_load_times
from tablesync.operators.scd2 import END_OF_TIME


def day(n):
    return dt.datetime(2026, 1, n)


def test_repair_drops_doubled_current_versions_and_cuts_long_ones(spark):
    schema = "sk long, name string, email string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current string"
    rows = [
        (1, "a", "x", day(1), day(9), "N"),  # reaches into the next version
        (2, "a", "y", day(3), END_OF_TIME, "Y"),
        (3, "a", "y", day(5), END_OF_TIME, "Y"),  # doubled
        (4, "b", "x", day(1), END_OF_TIME, "Y"),
        (5, "b", None, day(2), END_OF_TIME, "Y"),  # current versions differ
        (6, "c", "x", day(1), day(2), "N"),
        (7, "c", "x", day(1), END_OF_TIME, "Y"),  # equal starts
        (8, None, "x", day(1), END_OF_TIME, "Y"),
        (9, None, "x", day(2), END_OF_TIME, "Y"),
    ]
    result = repair_history(spark.createDataFrame(rows, schema), ["name"], "email")
    expected = [rows[0][:4] + (day(3), "N"), rows[1], *rows[3:]]
    assert sorted(map(tuple, result.history.collect())) == expected
    assert [tuple(r) for r in result.removed.collect()] == [(3, 2)]
    assert sorted(r[0] for r in result.ambiguous.collect()) == ["b", "c"]
    again = repair_history(result.history, ["name"], "email")
    assert sorted(map(tuple, again.history.collect())) == expected and again.removed.isEmpty()


def test_changes_skip_returns_and_ambiguous_loads(spark):
    rows = [
        (1, 1, "a"), (2, 1, None), (3, 1, None), (4, 1, "a"), (4, 1, "a"),  # to null and back, sent twice
        (1, 2, "a"), (3, 2, "b"),  # returns as an insert
        (1, 3, "a"), (2, 3, "b"), (2, 3, "c"), (3, 3, "d"),  # compared with what was loaded last
        (1, 4, "a"), (1, 4, "b"), (2, 4, "c"),  # never loaded before
    ]
    snapshots = spark.createDataFrame(rows, "load_no int, sk long, email string")
    got = attribute_changes(snapshots, "sk", ["email"], [1, 2, 3, 4]).collect()
    assert sorted(map(tuple, got), key=lambda r: (r[1], r[0])) == [
        (2, 1, "email", "a", None), (4, 1, "email", None, "a"), (3, 3, "email", "a", "d"),
    ]


def test_versions_open_where_a_load_time_sees_another_state(spark):
    rows = [
        (1, "a", day(1)), (1, "b", day(2)), (1, "c", day(4)), (1, "c", day(5)), (1, None, day(8)),
        (2, "a", day(20)),  # after the last load
        (3, None, day(1)), (3, None, day(1)),
    ]
    feed = spark.createDataFrame(rows, "id long, city string, updated_at timestamp_ntz")
    got = versions_at_load_times(feed, "id", ["city"], [day(9), day(3), day(4), day(6)])
    assert sorted(map(tuple, got.collect()), key=lambda r: (r[0], r[3])) == [
        (1, "b", "U", day(3), day(4), "N"),
        (1, "c", "U", day(4), day(9), "N"),
        (1, None, "I", day(9), END_OF_TIME, "Y"),
        (3, None, "I", day(3), END_OF_TIME, "Y"),
    ]
    assert versions_at_load_times(feed.limit(0), "id", ["city"], [day(1)]).isEmpty()
