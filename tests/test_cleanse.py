"""The cleanser: classes, actions, order of steps, validation and the SQL function."""

import pytest
from pyspark.sql import functions as F

from tablesync.functions.cleanse import (
    NAMED_CLASSES, clean_column, compare_rules, parse_rule, register_sql, rule_problems, rule_problems_frame,
)

ALL_CHARS = " " * 5 + "".join(chr(i) for i in range(256)) + " " * 10
LENGTHS = {
    ":print:": (110, 161), ":alnum:": (62, 209), ":alpha:": (52, 219), ":upper:": (26, 245),
    ":lower:": (26, 245), ":punct:": (32, 239), ":ascii:": (143, 128), ":cntrl:": (33, 238),
    ":blank:": (17, 254), ":graph:": (94, 177), ":space:": (21, 250), ":word:": (63, 208),
    ":xdigits:": (22, 249), "aeiou": (5, 266), "aeiouAEIOU": (10, 261),
}
# The dirty name of FIXTURES.md, with control characters around it.
DIRTY = chr(0) + chr(10) + "   John Doe Sydney, AUSTRALIA       " + chr(200) + chr(201) + chr(202)


def test_all_character_lengths(spark):
    df = spark.createDataFrame([(ALL_CHARS,)], "v string")
    exprs = []
    for cls in LENGTHS:
        exprs.append(F.length(clean_column("v", cls, "keep")))
        exprs.append(F.length(clean_column("v", cls, "delete")))
    got = df.select(*exprs).first()
    want = [n for pair in LENGTHS.values() for n in pair]
    assert list(got) == want


@pytest.mark.parametrize(
    "cls,action,expected",
    [
        (":print:", "KEEP", "   John Doe Sydney, AUSTRALIA       "),
        (":print:", "KEEP STRIP", "John Doe Sydney, AUSTRALIA"),
        (":print:", "KEEP STRIP UPPER", "JOHN DOE SYDNEY, AUSTRALIA"),
        (":graph:", "keep", "JohnDoeSydney,AUSTRALIA"),
        (":graph:", "keep strip", "JohnDoeSydney,AUSTRALIA"),
        (":graph:", "keep strip upper", "JOHNDOESYDNEY,AUSTRALIA"),
        (":print:", "keep ltrim", "John Doe Sydney, AUSTRALIA       "),
        (":print:", "keep rtrim", "   John Doe Sydney, AUSTRALIA"),
        (":print:", "keep strip lower upper", "JOHN DOE SYDNEY, AUSTRALIA"),
    ],
)
def test_dirty_name(spark, cls, action, expected):
    df = spark.createDataFrame([(DIRTY,), (None,)], "v string")
    got = [r[0] for r in df.select(clean_column("v", cls, action)).collect()]
    assert got == [expected, None]


def test_custom_set_is_literal(spark):
    df = spark.createDataFrame([("^abcdef-ABFé",)], "v string")
    assert df.select(clean_column("v", "^a-f", "DELETE")).first()[0] == "bcde" + "ABFé"


def test_long_values_cleansed_in_full(spark):
    value = ("x\t" * 20000) + "end"
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(clean_column("v")).first()[0] == "x" * 20000 + "end"


def test_invalid_rules_raise():
    with pytest.raises(ValueError):
        parse_rule(":digit:", "KEEP")
    with pytest.raises(ValueError):
        parse_rule(":print:", "KEEP SQUASH")
    with pytest.raises(ValueError):
        parse_rule(None, "KEEP")
    assert rule_problems(":Word:", "Keep  Strip") == []
    assert rule_problems(":digit:", None) == ["null_action", "unknown_class"]


def test_rule_problem_frame(spark):
    rules = spark.createDataFrame(
        [(1, ":print:", "keep"), (2, ":digit:", "KEEP"), (3, ":print:", "KEEP SQUASH"), (4, None, None), (5, "#*-", "delete strip")],
        "rule_id int, char_class string, action string",
    )
    got = sorted(tuple(r) for r in rule_problems_frame(rules).collect())
    assert got == [(2, "unknown_class"), (3, "unknown_action_word"), (4, "null_action"), (4, "null_class")]


def test_sql_function_matches_column_api(spark):
    register_sql(spark)
    values = [DIRTY, " a-b^c ", "ßé x", "", None, "\t tab \t"]
    rules = [(":print:", "keep"), (":graph:", "keep lower"), ("^a-f", "delete"), (":space:", "delete strip"),
             ("aeiou", "keep"), (":alpha:", "keep strip upper"), ("-", "keep rtrim")]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    df.createOrReplaceTempView("clean_values")
    for cls, action in rules:
        sql = [r[0] for r in spark.sql(f"SELECT clean_string(v, '{cls}', '{action}') FROM clean_values").collect()]
        api = [r[0] for r in df.select(clean_column("v", cls, action)).collect()]
        assert sql == api, (cls, action)
    defaults = [r[0] for r in spark.sql("SELECT clean_string(v) FROM clean_values").collect()]
    assert defaults == [r[0] for r in df.select(clean_column("v")).collect()]


def test_sql_function_rejects_bad_arguments(spark):
    register_sql(spark)
    with pytest.raises(Exception):
        spark.sql("SELECT clean_string('x', ':digit:')").collect()
    with pytest.raises(Exception):
        spark.sql("SELECT clean_string('x', ':print:', 'keep squash')").collect()


def test_compare_rules_one_row_per_rule(spark):
    df = spark.createDataFrame([(1, " Oslo\t")], "id int, city string")
    rules = [(1, ":print:", "keep strip"), (2, ":digit:", "keep"), (3, ":alpha:", "keep upper")]
    got = sorted(tuple(r) for r in compare_rules(df, "city", rules, keep=["id"]).collect())
    assert got == [(1, 1, "Oslo"), (1, 3, "OSLO")]


def test_named_classes_cover_documented_sizes():
    assert len(NAMED_CLASSES) == 13
