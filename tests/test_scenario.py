"""The three-load scenario: seed, unchanged repeat, then one change of each kind.

The contact rows are those of FIXTURES.md.
"""

import datetime as dt

import pytest

from tablesync import merge_table, scd2_load, sync_table
from tablesync.operators.scd2 import END_OF_TIME

SCHEMA = "sk bigint, first_name string, last_name string, email string"
SEED = [
    (1, "John", "Doe", "john.doe@foo.com"),
    (2, "Mary", "Jones", "mary.jones@bar.com"),
    (3, "Joe", "Bloggs", "joe@bloggs.com"),
]
THIRD = [
    (1, "John", "Doe", "john.doe@foo.com"),
    (2, "Mary", "Jones", "mary.smith@blah.com"),
    (4, "Billy", "Bob", "william.robert@gmail.com"),
]
THIRD_MERGE = [
    (1, "John", "Doe", "john.doe@foo.com"),
    (2, "Mary", "Smith", "mary.smith@blah.com"),
    (4, "Billy", "Bob", "william.robert@gmail.com"),
]
NAMES = ["first_name", "last_name"]
TRACKED = ["first_name", "last_name", "email"]


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _sync_three(spark, **opts):
    first = sync_table(spark.createDataFrame(SEED, SCHEMA), None, NAMES, TRACKED, **opts)
    t1 = spark.createDataFrame(first.target.collect(), first.target.schema)
    second = sync_table(spark.createDataFrame(SEED, SCHEMA), t1, NAMES, TRACKED, high_water=first.high_water, **opts)
    t2 = spark.createDataFrame(second.target.collect(), second.target.schema)
    assert second.changes.count() == 0
    assert rows(t2, t2.columns) == rows(t1, t1.columns)
    third = sync_table(spark.createDataFrame(THIRD, SCHEMA), t2, NAMES, TRACKED, high_water=second.high_water, **opts)
    return third


@pytest.mark.parametrize("compare", ["null_safe", "not_equal", "concat", "checksum"])
def test_sync_hard(spark, compare):
    third = _sync_three(spark, compare=compare)
    assert rows(third.target, ["sk", "first_name", "last_name", "email", "status"]) == [
        (1, "John", "Doe", "john.doe@foo.com", "I"),
        (2, "Mary", "Jones", "mary.smith@blah.com", "U"),
        (4, "Billy", "Bob", "william.robert@gmail.com", "I"),
    ]
    c = 0 if compare == "not_equal" else 1
    assert {tuple(r) for r in third.changes.collect()} == {("UPDATE", 2, 2, 1), ("DELETE", None, 3, c), ("INSERT", 4, None, c)}


def test_sync_soft_keeps_deleted_row(spark):
    third = _sync_three(spark, on_missing="flag")
    assert rows(third.target, ["sk", "first_name", "status"]) == [
        (1, "John", "I"), (2, "Mary", "U"), (3, "Joe", "D"), (4, "Billy", "I"),
    ]


def _merge_three(spark, **opts):
    first = merge_table(spark.createDataFrame(SEED, SCHEMA), None, "sk", TRACKED, **opts)
    t1 = spark.createDataFrame(first.target.collect(), first.target.schema)
    second = merge_table(spark.createDataFrame(SEED, SCHEMA), t1, "sk", TRACKED, **opts)
    assert second.changes.count() == 0
    t2 = spark.createDataFrame(second.target.collect(), second.target.schema)
    return merge_table(spark.createDataFrame(THIRD_MERGE, SCHEMA), t2, "sk", TRACKED, **opts)


@pytest.mark.parametrize("compare", ["null_safe", "not_equal", "concat", "checksum"])
def test_merge_hard(spark, compare):
    third = _merge_three(spark, compare=compare)
    assert rows(third.target, ["sk", "first_name", "last_name", "email", "status"]) == [
        (1, "John", "Doe", "john.doe@foo.com", "I"),
        (2, "Mary", "Smith", "mary.smith@blah.com", "U"),
        (4, "Billy", "Bob", "william.robert@gmail.com", "I"),
    ]
    assert {tuple(r) for r in third.changes.collect()} == {
        ("UPDATE", 2, "Mary", "Smith", "mary.smith@blah.com", 2),
        ("INSERT", 4, "Billy", "Bob", "william.robert@gmail.com", None),
        ("DELETE", None, None, None, None, 3),
    }


def test_merge_stored_checksum(spark):
    third = _merge_three(spark, compare="stored_checksum", fingerprint_col="fingerprint")
    got = {r["sk"]: r for r in third.target.collect()}
    assert got[2]["status"] == "U" and got[2]["last_name"] == "Smith"
    assert len({r["fingerprint"] for r in got.values()}) == 3


def test_merge_soft_logs_flag_as_update(spark):
    third = _merge_three(spark, on_missing="flag")
    assert rows(third.target, ["sk", "status"]) == [(1, "I"), (2, "U"), (3, "D"), (4, "I")]
    assert ("UPDATE", None, None, None, None, 3) in {tuple(r) for r in third.changes.collect()}


def test_merge_soft_flags_once(spark):
    target = spark.createDataFrame(
        [(3, "Joe", "Bloggs", "joe@bloggs.com", "D"), (5, "Ann", "Lee", "a@b.c", None)],
        SCHEMA + ", status string",
    )
    result = merge_table(spark.createDataFrame([], SCHEMA), target, "sk", TRACKED, on_missing="flag")
    assert rows(result.target, ["sk", "status"]) == [(3, "D"), (5, None)]
    assert result.changes.count() == 0


def test_scd2_three_loads_and_unchanged_fourth(spark):
    t1, t3, t4 = dt.datetime(2026, 1, 1), dt.datetime(2026, 3, 1), dt.datetime(2026, 4, 1)
    first = scd2_load(spark.createDataFrame(SEED, SCHEMA), None, NAMES, TRACKED, as_of=t1)
    h1 = spark.createDataFrame(first.target.collect(), first.target.schema)
    second = scd2_load(spark.createDataFrame(SEED, SCHEMA), h1, NAMES, TRACKED, as_of=dt.datetime(2026, 2, 1))
    h2 = spark.createDataFrame(second.target.collect(), second.target.schema)
    assert second.changes.count() == 0
    third = scd2_load(spark.createDataFrame(THIRD, SCHEMA), h2, NAMES, TRACKED, as_of=t3)
    h3 = spark.createDataFrame(third.target.collect(), third.target.schema)
    cols = ["sk", "first_name", "email", "status", "valid_from", "valid_to", "is_current"]
    expected = [
        (1, "John", "john.doe@foo.com", "I", t1, END_OF_TIME, "Y"),
        (2, "Mary", "mary.jones@bar.com", "U", t1, t3, "N"),
        (3, "Joe", "joe@bloggs.com", "D", t1, t3, "N"),
        (4, "Billy", "william.robert@gmail.com", "I", t3, END_OF_TIME, "Y"),
        (5, "Mary", "mary.smith@blah.com", "I", t3, END_OF_TIME, "Y"),
    ]
    assert rows(h3, cols) == expected
    fourth = scd2_load(spark.createDataFrame(THIRD, SCHEMA), h3, NAMES, TRACKED, as_of=t4)
    assert rows(fourth.target, cols) == expected
    assert fourth.changes.count() == 0


def test_scd2_rejects_earlier_load_time(spark):
    first = scd2_load(spark.createDataFrame(SEED, SCHEMA), None, NAMES, TRACKED, as_of=dt.datetime(2026, 3, 1))
    h1 = spark.createDataFrame(first.target.collect(), first.target.schema)
    with pytest.raises(ValueError):
        scd2_load(spark.createDataFrame(SEED, SCHEMA), h1, NAMES, TRACKED, as_of=dt.datetime(2026, 2, 1))


def test_null_keys_never_match_and_duplicates_quarantine(spark):
    source = spark.createDataFrame(
        [
            (1, None, None, "a@x"),
            (2, "Ann", "Lee", "ann@x"),
            (3, "Ann", "Lee", "other@x"),
            (4, "Bo", "Ek", "bo@x"),
            (4, "Bo", "Ek", "bo@x"),
        ],
        SCHEMA,
    )
    target = spark.createDataFrame(
        [(10, None, None, "a@x", "I"), (11, "Ann", "Lee", "ann@x", "I"), (12, "Bo", "Ek", "bo@x", "I")],
        SCHEMA + ", status string",
    )
    result = sync_table(source, target, NAMES, TRACKED)
    got = rows(result.target, ["sk", "first_name", "email", "status"])
    assert (11, "Ann", "ann@x", "I") in got
    assert (12, "Bo", "bo@x", "I") in got
    assert (13, None, "a@x", "I") in got
    assert all(r[0] != 10 for r in got)
    assert sorted(r["sk"] for r in result.quarantine.collect()) == [2, 3]


def test_case_insensitive_sync_keeps_target_spelling(spark):
    # Made-up names differing only in case and trailing spaces.
    target = spark.createDataFrame(
        [(7, "KELORA", "Vex", "k@x", "I"), (8, "Ann", "Lee", "ann@x", "I")], SCHEMA + ", status string"
    )
    source = spark.createDataFrame([(1, "Kelora ", "vex", "K@X"), (2, "ann", "LEE", "new@x")], SCHEMA)
    result = sync_table(source, target, NAMES, TRACKED, collation="lcase_rtrim")
    assert rows(result.target, ["sk", "first_name", "last_name", "email", "status"]) == [
        (7, "KELORA", "Vex", "k@x", "I"),
        (8, "ann", "LEE", "new@x", "U"),
    ]
