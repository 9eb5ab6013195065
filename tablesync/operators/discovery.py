"""What a table's values say about it: the columns that identify rows, and odd values by their shape."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


PORTIONS = 64
"""Groups of equal values are searched for different rows in one such portion first."""

WITNESSES = 100
"""Groups looked at closely for each set of columns that fails on the whole table."""


def _smallest_outside(columns: Sequence[str], alike: Iterable[frozenset[str]]) -> list[list[str]]:
    """Every smallest non-empty set of columns that lies within none of ``alike``, shorter ones first."""
    found = {frozenset([c]) for c in columns}
    for a in alike:
        inside = {s for s in found if s <= a}
        found -= inside
        longer = {s | {c} for s in inside for c in columns if c not in a}
        found |= {s for s in longer if not any(o < s for o in found | longer)}
    return sorted((sorted(s) for s in found), key=lambda s: (len(s), s))


def _agreements(table: DataFrame, suspects: Sequence[tuple[list[str], Column]]) -> set[frozenset[str]]:
    """Columns on which all rows of a group agree, for every group that holds different rows.

    Rows are grouped by each set of columns, among those that the condition beside it picks.
    """
    found = []
    for columns, condition in suspects:
        others = [c for c in table.columns if c not in columns]
        same = [F.min(F.xxhash64(c)) == F.max(F.xxhash64(c)) for c in others]
        shared = table.where(condition).groupBy(*columns).agg(F.array(*same).alias("same")).where(F.array_contains("same", False))
        agreed = F.array(*[F.when(F.col("same")[i], c) for i, c in enumerate(others)], *map(F.lit, columns))
        found.append(shared.select(F.array_compact(agreed).alias("agreed")))
    return {frozenset(r["agreed"]) for r in reduce(DataFrame.union, found).distinct().collect()} if found else set()


def natural_keys(table: DataFrame) -> list[tuple[list[str], bool]]:
    """Every smallest set of columns that no two different rows agree on, and whether it holds a null.

    Rows equal in all columns count once and null equals null.  A table with one
    row or none is identified by every single column.

    Two different rows that agree on some columns rule out every set within those
    columns, so only the smallest sets that no such pair has ruled out are tried.  One
    portion of the groups mostly holds a pair; sets that pass there are tried on all
    rows, of which only 64-bit hashes are shuffled.  Where groups seem to hold different
    rows, their values decide.
    """
    columns = sorted(table.columns)
    rows = table.select(*columns)
    nulls = rows.agg(*[F.coalesce(F.bool_or(F.col(c).isNull()), F.lit(False)).alias(c) for c in columns]).first()

    def value(names: Sequence[str]) -> Column:
        return F.xxhash64(*[F.xxhash64(c) for c in names])  # the inner hash tells a null from no value

    alike: set[frozenset[str]] = set()
    passed: set[frozenset[str]] = set()
    keys: set[frozenset[str]] = set()
    while True:
        smallest = _smallest_outside(columns, alike)
        tried = [s for s in smallest if frozenset(s) not in passed]
        if tried:
            passed |= set(map(frozenset, tried))
            alike |= _agreements(rows, [(s, F.pmod(value(s), F.lit(PORTIONS)) == 0) for s in tried])
            continue
        tried = [s for s in smallest if frozenset(s) not in keys]
        if not tried:
            return [(s, any(nulls[c] for c in s)) for s in smallest]
        keys |= set(map(frozenset, tried))
        mixed = [
            rows.select(value(s).alias("held"), value(columns).alias("row"))
            .groupBy("held")
            .agg(F.min("row").alias("low"), F.max("row").alias("high"))
            .where("low <> high")
            .select(F.lit(i).alias("tried"), "held")
            .limit(WITNESSES)
            for i, s in enumerate(tried)
        ]
        held: dict[int, list[int]] = {}
        for r in reduce(DataFrame.union, mixed).collect():
            held.setdefault(r["tried"], []).append(r["held"])
        alike |= _agreements(rows, [(tried[i], value(tried[i]).isin(h)) for i, h in held.items()])


def value_shape(value: Column) -> Column:
    """A text with capitals as ``A``, other letters as ``a``, digits as ``9`` and runs of one character cut to one.

    ``Élan  van-42`` becomes ``Aa a-9``.  Letters of all scripts count; other characters stay.
    """
    shape = F.regexp_replace(value, r"\p{Lu}", "A")
    shape = F.regexp_replace(shape, r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}]", "a")
    shape = F.regexp_replace(shape, "[0-9]", "9")
    return F.regexp_replace(shape, r"(?s)(.)\1++", "$1")


def rare_shapes(table: DataFrame, columns: Sequence[str], one_in: int = 1000) -> DataFrame:
    """Shapes that fewer than one in ``one_in`` non-null values of a column have.

    Returns ``column_name, shape, n_values, example``, the smallest value by code point.
    """
    values = table.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v"))
    shapes = (
        values.select("v.*")
        .where("value is not null")
        .groupBy("column_name", value_shape(F.col("value")).alias("shape"))
        .agg(F.count("*").alias("n_values"), F.min("value").alias("example"))
    )
    totals = shapes.groupBy("column_name").agg(F.sum("n_values").alias("total"))  # one row per column
    return (
        shapes.join(F.broadcast(totals), "column_name")
        .where(F.col("n_values") * one_in < F.col("total"))
        .select("column_name", "shape", "n_values", "example")
    )
