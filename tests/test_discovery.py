"""Keys and value shapes against plain Python versions."""

import random
import unicodedata
from collections import Counter
from itertools import combinations, groupby

from pyspark.sql import functions as F

from tablesync.operators.discovery import natural_keys, rare_shapes, value_shape
from tablesync.plans.reports import CONTACT_TABLES, TEXT_COLUMNS, natural_key_discovery, value_shape_outliers
from tablesync.sources.snapshot import read_table


def smallest_keys(columns, rows):
    rows, keys = set(rows), []
    for size in range(1, len(columns) + 1):
        for s in combinations(range(len(columns)), size):
            if not any(set(k) <= set(s) for k in keys) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                keys.append(s)
    return {(",".join(sorted(columns[i] for i in k)), any(r[i] is None for r in rows for i in k)) for k in keys}


def shape(value):
    def kind(c):
        group = unicodedata.category(c)
        return "A" if group == "Lu" else "a" if group[0] == "L" else "9" if c in "0123456789" else c

    return "".join(c for c, _ in groupby(map(kind, value)))


def test_keys_equal_trying_all_sets(spark):
    rng = random.Random(4)
    columns = ["d", "a", "c", "b"]
    for values in (2, 3, 6):
        rows = [tuple(rng.choice([None, *range(values)]) for _ in columns) for _ in range(12)]
        table = spark.createDataFrame(rows + rows[:3], "d int, a int, c int, b int")
        assert {(",".join(k), null) for k, null in natural_keys(table)} == smallest_keys(columns, rows)


def test_every_column_identifies_one_row_or_none(spark):
    table = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    assert natural_keys(table) == [(["a"], False), (["b"], True)]
    assert natural_keys(table.limit(0)) == [(["a"], False), (["b"], False)]


def test_a_wide_table_does_not_try_every_set(spark):
    columns = [f"c{i:02d}" for i in range(18)]  # 48,620 sets of nine columns alone
    rows = [[i] * 18 for i in range(18)]
    rows += [[i] * i + [-1] + [i] * (17 - i) for i in range(18)]  # each differs from the one above in one column
    table = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    assert natural_keys(table) == [(columns, False)]


def test_keys_of_the_contact_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    found = {}
    for r in natural_key_discovery(spark, folder).collect():
        assert r.n_columns == len(r.column_set.split(","))
        found.setdefault(r.table_name, set()).add((r.column_set, r.has_null))
    for name in CONTACT_TABLES:
        table = read_table(spark, folder, name)
        assert found[name] == smallest_keys(table.columns, map(tuple, table.collect()))


def test_shapes_of_all_scripts(spark):
    values = ["Élan  van-42", "", "Жук", "李小龙", "a\n\n\tb", "​​X", "😀😀é", "ǅ", "٣٣", "x" * 100_000 + "1"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", value_shape(F.col("v")).alias("s")).collect()
    assert {r.v: r.s for r in rows} == {v: shape(v) for v in values}
    assert shape(values[0]) == "Aa a-9"


def test_a_shape_is_rare_below_the_share(spark):
    rows = [("ab",)] * 7 + [("B1",), ("A1",), ("-",), (None,)]
    table = spark.createDataFrame(rows, "v string")
    assert [tuple(r) for r in rare_shapes(table, ["v"], one_in=5).collect()] == [("v", "-", 1, "-")]
    assert rare_shapes(table.limit(0), ["v"]).count() == 0


def test_rare_shapes_of_the_contact_tables(spark, data_root):
    folder = str(data_root / "sf0.01")
    expected = set()
    for name, columns in TEXT_COLUMNS.items():
        rows = read_table(spark, folder, name).select(*columns).collect()
        for c in columns:
            values = [r[c] for r in rows if r[c] is not None]
            counts, least = Counter(map(shape, values)), {}
            for v in sorted(values, reverse=True):
                least[shape(v)] = v
            expected |= {(name, c, s, n, least[s]) for s, n in counts.items() if n * 1000 < len(values)}
    got = [tuple(r) for r in value_shape_outliers(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected
