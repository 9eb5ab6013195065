"""Change tests on the edge cases of null, '' and shifted boundaries."""

import pytest
from pyspark.sql import functions as F

from tablesync.functions.compare import change_test
from tablesync.functions.fingerprint import fingerprint

CASES = [
    (("a", "b"), ("a", "b"), {"not_equal": 0, "concat": 0, "null_safe": 0, "checksum": 0}),
    (("a", "b"), ("a", "c"), {"not_equal": 1, "concat": 1, "null_safe": 1, "checksum": 1}),
    (("a", "b"), ("a", None), {"not_equal": 0, "concat": 1, "null_safe": 1, "checksum": 1}),
    (("a", None), ("a", None), {"not_equal": 0, "concat": 0, "null_safe": 0, "checksum": 0}),
    (("a", ""), ("a", None), {"not_equal": 0, "concat": 0, "null_safe": 1, "checksum": 1}),
    (("ab", "c"), ("a", "bc"), {"not_equal": 1, "concat": 0, "null_safe": 1, "checksum": 1}),
    (("a", None), (None, "a"), {"not_equal": 0, "concat": 0, "null_safe": 1, "checksum": 1}),
    (("a", "b"), ("x", None), {"not_equal": 1, "concat": 1, "null_safe": 1, "checksum": 1}),
]


@pytest.mark.parametrize("test", ["not_equal", "concat", "null_safe", "checksum"])
def test_change_tests(spark, test):
    df = spark.createDataFrame([(*t, *s) for t, s, _ in CASES], "t1 string, t2 string, s1 string, s2 string")
    fn = change_test(test)
    got = [r[0] for r in df.select(fn([F.col("s1"), F.col("s2")], [F.col("t1"), F.col("t2")]).cast("int")).collect()]
    assert got == [expected[test] for _, _, expected in CASES]


def test_compare_against_missing_row(spark):
    df = spark.createDataFrame([(None, None), ("a", None)], "a string, b string")
    got = [r[0] for r in df.select(change_test("null_safe")([F.col("a"), F.col("b")], None).cast("int")).collect()]
    assert got == [0, 1]


def test_fingerprint_example_and_encoding(spark):
    df = spark.createDataFrame(
        [(7, "Ana", None, ""), (7, "Ana", "", None), (7, "Ab", "c", ""), (7, "A", "bc", "")],
        "sk bigint, a string, b string, c string",
    )
    fps = [r[0] for r in df.select(fingerprint(["sk", "a", "b", "c"])).collect()]
    assert fps[0] == "b5fa3175715975c97390d5a7c58ce838"
    assert len(set(fps)) == 4


def test_short_checksum_demo_strings_differ(spark):
    # Three strings known to collide under a weak 32-bit checksum.
    df = spark.createDataFrame([("2Volvo Director 20",), ("3Volvo Director 30",), ("4Volvo Director 40",)], "v string")
    assert df.select(fingerprint(["v"])).distinct().count() == 3
    assert df.select(F.xxhash64("v")).distinct().count() == 3
