"""Jobs over a few contacts made up for the test, with every expected row written out."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablesync.plans import cleansing, loads, reports
from tests.helpers import bag

FIRST, FIFTH, STOPPED, SIXTH = (dt.datetime(2026, 3, d) for d in (1, 5, 6, 7))
END = dt.datetime(9999, 12, 31, 23, 59, 59)
HOUR = dt.timedelta(hours=1)

TYPES = {"load_no": pa.int32(), "sk": pa.int64(), "addr_id": pa.int64(), "run_id": pa.int64()}
TIMES = {"extracted_at", "valid_from", "valid_to", "as_of", "updated_at"}
PERSON = "sk first_name last_name email"

TABLES = {
    "contact_snapshot": (
        f"load_no {PERSON} extracted_at",
        [
            (5, 1, "Ann", "Lee", "a@x", FIFTH),
            (5, 2, "Bob", "Ray", "b@old", FIFTH),
            (5, 7, "Eve", "Orr", "g@x", FIFTH),
            (5, 9, "Gus", "Ito", "h@x", FIFTH),
            (6, 1, "Ann", "Lee", "a@x", SIXTH),
            (6, 1, "Ann", "Lee", "a@x", SIXTH),  # sent twice
            (6, 2, "Bob", "Ray", "b@x", SIXTH),
            (6, 3, "Cy", "Fox", None, SIXTH),
            (6, 4, "Di", "Kay", "d@x", SIXTH),  # namesakes
            (6, 5, "Di", "Kay", "e@x", SIXTH),
            (6, 6, None, None, "f@x", SIXTH),
            (6, 8, " Zoë​", "ÅngЖ ", None, SIXTH),
        ],
    ),
    "contact_target": (
        f"{PERSON} status",
        [
            (101, "Ann", "Lee", "a@x", "I"),
            (102, "Bob", "Ray", "b@old", None),
            (103, "Eve", "Orr", "g@x", "U"),
            (104, None, None, "f@x", "I"),
            (105, "Old", "Sam", None, "D"),
        ],
    ),
    "contact_mirror": (
        f"{PERSON} status fingerprint",
        [(1, "ANN", "Lee ", "A@X", "I", None), (2, "Bob", "Ray", "b@old", "I", None), (7, "Eve", "Orr", "g@x", "I", None)],
    ),
    "contact_dim": (
        f"{PERSON} status valid_from valid_to is_current",
        [
            (1, "ann", "LEE", "a@x ", "I", FIFTH, END, "Y"),
            (2, "BOB", "ray", "b@old", "I", FIFTH, END, "Y"),
            (3, "Eve", "Orr", "g@x", "I", FIFTH, END, "Y"),
            (4, "Bob", "Ray", "b@0", "U", FIRST, FIFTH, "N"),
            (5, "Gus", "Ito", "h@x", "I", FIFTH, END, "Y"),
            (6, "Gus", "Ito", "h@x", "I", FIFTH, END, "Y"),
        ],
    ),
    "contact_address": (
        "addr_id sk updated_at",
        [
            (1, 7, FIFTH + HOUR),
            (1, 7, SIXTH + HOUR),  # the contact is gone by then
            (2, 2, FIFTH + HOUR),  # the valid version bears the name in other letters
            (3, 99, FIFTH + HOUR),
            (4, None, FIFTH + HOUR),
            (5, 7, FIRST),  # before the first load
            (6, 9, FIFTH + HOUR),
            (6, 9, FIFTH + HOUR),
        ],
    ),
    "load_runs": (
        "run_id load_no as_of outcome",
        [(1, 5, FIFTH, "succeeded"), (2, 6, STOPPED, "stopped"), (3, 6, SIXTH, "succeeded")],
    ),
}


@pytest.fixture(scope="module")
def contacts(tmp_path_factory):
    folder = tmp_path_factory.mktemp("contacts")
    for name, (columns, rows) in TABLES.items():
        columns = columns.split()
        types = [pa.timestamp("us") if c in TIMES else TYPES.get(c, pa.string()) for c in columns]
        arrays = [pa.array(values, t) for values, t in zip(zip(*rows), types)]
        pq.write_table(pa.table(arrays, names=columns), folder / f"{name}.parquet")
    return str(folder)


def test_changed_rows_of_a_sync(spark, contacts):
    none = (None, None, None)
    assert bag(loads.sync_changed_rows(spark, contacts).collect()) == bag([
        ("UPDATE", 2, 102, "Bob", "Ray", "b@old", "Bob", "Ray", "b@x"),
        ("INSERT", 3, None, *none, "Cy", "Fox", None),
        ("INSERT", 6, None, *none, None, None, "f@x"),
        ("INSERT", 8, None, *none, " Zoë​", "ÅngЖ ", None),
        ("DELETE", None, 103, "Eve", "Orr", "g@x", *none),
        ("DELETE", None, 104, None, None, "f@x", *none),
        ("DELETE", None, 105, "Old", "Sam", None, *none),
    ])


def test_merge_ignores_letter_case_and_trailing_spaces(spark, contacts):
    assert bag(loads.merge_case_insensitive(spark, contacts).collect()) == bag([
        (1, "ANN", "Lee ", "A@X", "I"),
        (2, "Bob", "Ray", "b@x", "U"),
        (3, "Cy", "Fox", None, "I"),
        (4, "Di", "Kay", "d@x", "I"),
        (5, "Di", "Kay", "e@x", "I"),
        (6, None, None, "f@x", "I"),
        (8, " Zoë​", "ÅngЖ ", None, "I"),
    ])


def test_type_2_load_ignores_letter_case_and_trailing_spaces(spark, contacts):
    old, new = TABLES["contact_dim"][1], ("I", SIXTH, END, "Y")
    assert bag(loads.scd2_case_insensitive(spark, contacts).collect()) == bag([
        old[0],
        (2, "BOB", "ray", "b@old", "U", FIFTH, SIXTH, "N"),
        (3, "Eve", "Orr", "g@x", "D", FIFTH, SIXTH, "N"),
        *old[3:],  # a key with two current versions is left alone
        (7, "Cy", "Fox", None, *new),
        (8, None, None, "f@x", *new),
        (9, " Zoë​", "ÅngЖ ", None, *new),
        (10, "Bob", "Ray", "b@x", *new),
    ])


def test_reconciliation_lists_unequal_counts(spark, contacts):
    assert bag(reports.load_reconciliation(spark, contacts).collect()) == bag([
        ("Ann", "Lee", "a@x", 1, 1, 0, 0),
        ("ANN", "Lee ", "A@X", 0, 0, 1, 0),
        ("ann", "LEE", "a@x ", 0, 0, 0, 1),
        ("Bob", "Ray", "b@old", 1, 1, 1, 0),
        ("BOB", "ray", "b@old", 0, 0, 0, 1),
        ("Gus", "Ito", "h@x", 1, 0, 0, 2),
        (None, None, "f@x", 0, 1, 0, 0),
    ])


def test_character_ranges_keep_accented_letters(spark, contacts):
    assert bag(cleansing.clean_custom_ranges(spark, contacts).collect()) == bag([
        *[(1, "Ann", "Lee")] * 2, (2, "Bob", "Ray"), (3, "Cy", "Fox"), (4, "Di", "Kay"), (5, "Di", "Kay"),
        (6, None, None), (8, "Zoë", "Ång"),
    ])
