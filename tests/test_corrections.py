"""Corrections and audits of histories against brute-force readings of their rules."""

import collections
import datetime as dt
import random

import pyarrow.parquet as pq
import pytest
from tablesync.operators.history import joined_histories
from tablesync.operators.load import merge_table, undo_merge
from tablesync.operators.scd2 import scd2_load
from tablesync.plans import loads
from tablesync.sources.store import VersionStore
from tests.helpers import bag

END = dt.datetime(9999, 12, 31, 23, 59, 59)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    here = data_root / request.param
    return here if here.exists() else data_root.parent / request.param


def rows(folder, table, *columns):
    data = pq.read_table(folder / f"{table}.parquet", columns=list(columns)).to_pydict()
    return list(zip(*(data[c] for c in columns)))


def edits(a, b):
    """Single-character insertions, deletions and replacements from ``a`` to ``b``."""
    line = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, line[0] = line[0], i
        for j, y in enumerate(b, 1):
            before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
    return line[-1]


def fold(x):
    return (x or "").strip(" ").lower()


def test_undo_without_edits_gives_the_old_target(spark):
    target = spark.createDataFrame([(1, "a", "I", 5), (2, None, "U", 6), (3, "c", None, 7), (4, "d", "D", 8)], "sk long, name string, status string, note int")
    source = spark.createDataFrame([(1, "a"), (2, "b"), (5, "e"), (3, "x"), (3, "y")], "sk long, name string")
    for options in ({}, {"on_missing": "flag"}, {"on_missing": "flag", "revive": True}):
        result = merge_table(source, target, "sk", ["name"], **options)
        assert bag(undo_merge(result.target, result.images, "sk").drop("conflict").collect()) == bag(target.collect())
        result.release()


def test_address_gaps_leave_the_contact_alone(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 10)]
    people = spark.createDataFrame([(1, "a", day[0], day[6]), (2, "b", day[1], END)], "sk long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    homes = [(1, 7, day[1], day[3]), (1, 8, day[2], day[4]), (1, 7, day[5], END), (3, 9, day[0], END), (None, 5, day[0], END)]
    homes = spark.createDataFrame(homes, "sk long, home long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert bag(joined_histories(people, homes, "sk").collect()) == bag([
        (1, "a", None, day[0], day[1]), (1, "a", 7, day[1], day[3]), (1, "a", 8, day[2], day[4]),
        (1, "a", None, day[4], day[5]), (1, "a", 7, day[5], day[6]), (2, "b", None, day[1], END),
    ])
    assert joined_histories(people.limit(0), homes, "sk").isEmpty()
    assert joined_histories(people, homes.limit(0), "sk").count() == 2


def test_returning_contacts_continue_their_deleted_version(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 10)]
    schema = "sk long, name string, email string, status string, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current string"
    old = [
        (1, "same", "x", "U", day[0], day[1], "N"), (2, "same", None, "D", day[1], day[2], "N"),
        (3, "other", "x", "D", day[0], day[1], "N"),
        (4, "updated", "x", "U", day[0], day[1], "N"),  # the newest version was not closed by a delete
        (5, "live", "x", "D", day[0], day[1], "N"), (6, "live", "y", "I", day[1], END, "Y"),
        (7, "away", "x", "D", day[0], day[1], "N"), (8, "twice", "x", "D", day[0], day[1], "N"),
        (9, None, "x", "D", day[0], day[1], "N"),
    ]
    source = [(11, "same", None), (12, "other", "y"), (13, "updated", "x"), (14, "live", "x"), (15, "twice", "x"), (16, "twice", "x"), (17, None, "x")]
    source = spark.createDataFrame(source, "sk long, name string, email string")
    result = scd2_load(source, spark.createDataFrame(old, schema), ["name"], ["name", "email"], as_of=day[5], reopen=True)
    new = ("I", day[5], END, "Y")
    after = [
        old[0], (2, "same", None, "I", day[1], END, "Y"), *old[2:5], (6, "live", "y", "U", day[1], day[5], "N"), *old[6:],
        (10, "other", "y", *new), (11, "updated", "x", *new), (12, None, "x", *new), (13, "live", "x", *new),
    ]
    assert bag(result.target.collect()) == bag(after)
    assert {(r["action"], r["src_sk"], r["tgt_sk"]) for r in result.changes.collect()} == {
        ("UPDATE", 11, 2), ("INSERT", 12, None), ("INSERT", 13, None), ("UPDATE", 14, 6), ("INSERT", 17, None),
    }
    assert {r["sk"] for r in result.quarantine.collect()} == {15, 16}
    again = scd2_load(source, spark.createDataFrame(after, schema), ["name"], ["name", "email"], as_of=day[6], reopen=True)
    assert {r["name"] for r in again.target.exceptAll(result.target).collect()} == {None}


def test_refreshed_targets_agree_but_for_ambiguous_contacts(spark, folder):
    source = rows(folder, "contact_snapshot", "load_no", "sk", "first_name", "last_name", "email")
    newest = max(r[0] for r in source)
    held = [[r[1:] for r in {r[1:] for r in source if r[0] == newest}]]  # rows sent twice count once
    for job in (loads.sync_null_safe_hard, loads.merge_null_safe_hard):
        held.append([r[1:4] for r in job(spark, str(folder)).collect() if r["status"] != "D"])
    held.append([r[1:4] for r in loads.scd2_null_safe(spark, str(folder)).collect() if r["is_current"] == "Y"])
    counts = [collections.Counter(table) for table in held]
    expected = [(*c, *(n[c] for n in counts)) for c in set().union(*counts) if len({n[c] for n in counts}) > 1]
    assert expected and bag(loads.refresh_all_targets(spark, str(folder)).collect()) == bag(expected)


def test_targets_are_refreshed_together_or_not_at_all(spark, folder, scratch, monkeypatch):
    spark.conf.set("spark.tablesync.state", scratch)
    try:
        write = VersionStore.write

        def stops_at_mirror(self, attempt, part, df):
            if part == "mirror":
                raise OSError("made up for the test")
            write(self, attempt, part, df)

        monkeypatch.setattr(VersionStore, "write", stops_at_mirror)
        with pytest.raises(OSError):
            loads.refresh_all_targets(spark, str(folder))
        assert VersionStore(spark, f"{scratch}/refresh_all_targets").latest() is None
        monkeypatch.setattr(loads, "load_time", lambda *_: dt.datetime(2000, 1, 1))
        with pytest.raises(ValueError, match="earlier"):
            loads.refresh_all_targets(spark, str(folder))
    finally:
        spark.conf.unset("spark.tablesync.state")
