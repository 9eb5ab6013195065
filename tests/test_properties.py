"""Properties of null-safe loads over generated snapshots with unique, non-null keys."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablesync import merge_table, scd2_load, sync_table

SCHEMA = "sk bigint, first_name string, last_name string, email string"
TRACKED = ["first_name", "last_name", "email"]
NAMES = ["first_name", "last_name"]
END = dt.datetime(9999, 12, 31, 23, 59, 59)

values = st.one_of(st.none(), st.sampled_from(["", "a", "A", "a ", " a", "é", "b\t"]))
snapshot = st.lists(st.tuples(st.sampled_from(["x", "y", "z", "x "]), values), min_size=0, max_size=8, unique_by=lambda r: r[0])
PROFILE = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _rows(names_emails, base):
    return [(base + i, name, "L", email) for i, (name, email) in enumerate(names_emails)]


def _frozen(spark, df):
    return spark.createDataFrame(df.collect(), df.schema)


@PROFILE
@given(first=snapshot, second=snapshot)
def test_merge_then_repeat(spark, first, second):
    src1 = spark.createDataFrame(_rows(first, 1), SCHEMA)
    t1 = _frozen(spark, merge_table(src1, None, "sk", TRACKED).target)
    src2 = spark.createDataFrame(_rows(second, 1), SCHEMA)
    r2 = merge_table(src2, t1, "sk", TRACKED)
    t2 = _frozen(spark, r2.target)
    assert sorted(map(tuple, t2.select("sk", *TRACKED).collect()), key=str) == sorted(_rows(second, 1), key=str)
    again = merge_table(src2, t2, "sk", TRACKED)
    assert again.changes.count() == 0
    assert sorted(map(tuple, again.target.collect()), key=str) == sorted(map(tuple, t2.collect()), key=str)


@PROFILE
@given(first=snapshot, second=snapshot)
def test_sync_then_repeat(spark, first, second):
    src1 = spark.createDataFrame(_rows(first, 1), SCHEMA)
    r1 = sync_table(src1, None, NAMES, TRACKED)
    t1 = _frozen(spark, r1.target)
    src2 = spark.createDataFrame(_rows(second, 50), SCHEMA)
    r2 = sync_table(src2, t1, NAMES, TRACKED, high_water=r1.high_water)
    t2 = _frozen(spark, r2.target)
    live = sorted(map(tuple, t2.select(*TRACKED).collect()), key=str)
    assert live == sorted([(n, "L", e) for n, e in second], key=str)
    keys = [r["sk"] for r in t2.collect()]
    assert len(keys) == len(set(keys))
    again = sync_table(src2, t2, NAMES, TRACKED, high_water=r2.high_water)
    assert again.changes.count() == 0


@PROFILE
@given(first=snapshot, second=snapshot)
def test_scd2_history_invariants(spark, first, second):
    t1, t2, t3 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    h1 = _frozen(spark, scd2_load(spark.createDataFrame(_rows(first, 1), SCHEMA), None, NAMES, TRACKED, as_of=t1).target)
    src2 = spark.createDataFrame(_rows(second, 50), SCHEMA)
    h2 = _frozen(spark, scd2_load(src2, h1, NAMES, TRACKED, as_of=t2).target)
    rows = h2.collect()
    current = [r for r in rows if r["is_current"] == "Y"]
    assert sorted((r["first_name"], r["email"]) for r in current) == sorted(second, key=lambda x: x)
    by_key = {}
    for r in rows:
        assert r["valid_from"] < r["valid_to"] and (r["is_current"] == "Y") == (r["valid_to"] == END)
        by_key.setdefault((r["first_name"], r["last_name"]), []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["valid_from"])
        for a, b in zip(versions, versions[1:]):
            assert a["valid_to"] <= b["valid_from"]
    again = scd2_load(src2, h2, NAMES, TRACKED, as_of=t3)
    assert again.changes.count() == 0
