"""Checks and profiles that tell a team what a load will have to deal with.

All of them are aggregations with partial (map-side) aggregation, so a key that
holds a large share of the rows is collapsed before the shuffle; problem rows
are fetched back with semi-joins against the (small) sets of problem keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.cleanse import clean_column
from tablesync.functions.compare import row_hash64
from tablesync.functions.fingerprint import fingerprint


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def snapshot_problems(
    snapshots: DataFrame,
    *,
    load_col: str = "load_no",
    id_col: str = "sk",
    keys: Sequence[str] = ("first_name", "last_name"),
    values: Sequence[str] = ("first_name", "last_name", "email"),
) -> DataFrame:
    """Rows a load must dedupe or quarantine, per load and problem.

    Distinct rows (all columns) with ``copies``, their count, and a problem:
    ``repeated`` (copies > 1), ``conflicting_sk`` (another distinct row of the
    load has the same id but other values) or ``ambiguous_key`` (both key parts
    non-null and another distinct row of the load has the same key).
    """
    cols = snapshots.columns
    distinct_rows = snapshots.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    repeated = distinct_rows.where(F.col("copies") > 1).withColumn("problem", F.lit("repeated"))

    tuple_ = F.struct(*[F.col(v) for v in values])
    conflicted_ids = (
        distinct_rows.groupBy(load_col, id_col)
        .agg(F.min(tuple_).alias("_lo"), F.max(tuple_).alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select(load_col, id_col)
    )
    conflicting = distinct_rows.join(conflicted_ids, [load_col, id_col], "left_semi").withColumn(
        "problem", F.lit("conflicting_sk")
    )
    keyed = distinct_rows.where(_not_null(keys))
    shared_keys = keyed.groupBy(load_col, *keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    ambiguous = keyed.join(shared_keys, [load_col, *keys], "left_semi").withColumn("problem", F.lit("ambiguous_key"))
    order = [*cols, "problem", "copies"]
    return repeated.select(*order).unionByName(conflicting.select(*order)).unionByName(ambiguous.select(*order))


def natural_key_duplicates(
    rows: DataFrame, keys: Sequence[str] = ("first_name", "last_name"), id_col: str = "sk"
) -> DataFrame:
    """Natural keys (no null part) carried by more than one distinct id, with row counts."""
    per_id = rows.where(_not_null(keys)).groupBy(*keys, id_col).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_id.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_sk"), F.sum("_rows").alias("n_rows"))
        .where(F.col("n_sk") > 1)
    )


def value_profile(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], long_after: int = 8000) -> DataFrame:
    """Dirt profile of text columns: one row per (table, column).

    Counts rows, nulls, values with a character outside U+0020..U+007E, values
    starting or ending with U+0020, values longer than ``long_after``
    characters, and values the default cleansing (printable ASCII, stripped)
    would alter.  Each table is scanned once; columns are unpivoted with
    ``stack`` and aggregated together.
    """
    parts = []
    for table, (df, cols) in tables.items():
        long_form = df.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols]))
        )
        v = F.col("v")
        present = v.isNotNull()
        cleaned = clean_column(v, ":print:", "KEEP STRIP")
        flags = long_form.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum((~present).cast("long")).alias("n_null"),
            F.sum((present & v.rlike("[^\\x20-\\x7E]")).cast("long")).alias("n_nonprint"),
            F.sum((present & (v.startswith(" ") | v.endswith(" "))).cast("long")).alias("n_padded"),
            F.sum((present & (F.length(v) > long_after)).cast("long")).alias("n_long"),
            F.sum((present & (cleaned != v)).cast("long")).alias("n_changed"),
        )
        parts.append(flags.select(F.lit(table).alias("table_name"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_fingerprints(df: DataFrame, cols: Sequence[str], stored: str = "fingerprint", id_col: str = "sk") -> DataFrame:
    """Rows whose stored fingerprint is null (``missing``) or not that of their values (``stale``)."""
    expected = fingerprint(list(cols))
    return (
        df.select(F.col(id_col), F.col(stored).alias("stored"), expected.alias("expected"))
        .withColumn(
            "problem",
            F.when(F.col("stored").isNull(), F.lit("missing")).when(F.col("stored") != F.col("expected"), F.lit("stale")),
        )
        .where(F.col("problem").isNotNull())
    )


def fingerprint_collisions(df: DataFrame, cols: Sequence[str], hex_digits: int = 8) -> DataFrame:
    """Fingerprint prefixes of ``hex_digits`` shared by several distinct tuples of ``cols``."""
    tuples = df.select(*cols).distinct()
    return (
        tuples.select(F.substring(fingerprint(list(cols)), 1, hex_digits).alias("fp_prefix"))
        .groupBy("fp_prefix")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def changed_ids_per_load(
    snapshots: DataFrame,
    *,
    load_col: str = "load_no",
    id_col: str = "sk",
    values: Sequence[str] = ("first_name", "last_name", "email"),
) -> DataFrame:
    """Per load k >= 2: ids inserted, deleted and changed since load k - 1.

    An id's state in a load is its set of distinct value tuples.  The set is
    summarised by a count and a sum of 64-bit tuple hashes (so the counts are
    exact up to hash collisions, about 2^-64 per id); each id's state in load k
    is then paired with its state in load k - 1 by a second aggregation on
    (id, k), with no join and no per-id collection of rows.
    """
    tuples = snapshots.select(load_col, id_col, *values).distinct()
    state = tuples.groupBy(load_col, id_col).agg(
        F.sum(row_hash64([F.col(v) for v in values]).cast("decimal(38,0)")).alias("_h"),
        F.count(F.lit(1)).alias("_n"),
    )
    sides = state.select(
        id_col,
        F.inline(
            F.array(
                F.struct(F.col(load_col).alias("_k"), F.lit(True).alias("_cur"), F.col("_h"), F.col("_n")),
                F.struct((F.col(load_col) + 1).alias("_k"), F.lit(False).alias("_cur"), F.col("_h"), F.col("_n")),
            )
        ),
    )
    paired = sides.groupBy("_k", id_col).agg(
        F.max(F.when(F.col("_cur"), F.struct("_h", "_n"))).alias("now"),
        F.max(F.when(~F.col("_cur"), F.struct("_h", "_n"))).alias("before"),
    )
    first, top = snapshots.agg(F.min(load_col), F.max(load_col)).first()
    now, before = F.col("now"), F.col("before")
    return (
        paired.where((F.col("_k") > F.lit(first)) & (F.col("_k") <= F.lit(top)))
        .groupBy(F.col("_k").alias(load_col))
        .agg(
            F.sum((now.isNotNull() & before.isNull()).cast("long")).cast("double").alias("inserted"),
            F.sum((now.isNull() & before.isNotNull()).cast("long")).cast("double").alias("deleted"),
            F.sum((now.isNotNull() & before.isNotNull() & (now != before)).cast("long")).cast("double").alias("changed"),
        )
    )


def count_mismatches(tables: dict[str, DataFrame], cols: Sequence[str]) -> DataFrame:
    """Combinations of ``cols`` that the tables do not all hold equally often.

    Returns ``cols`` and a column ``n_<name>`` per table; null equals only null.
    Rows are counted before the shuffle, so a frequent combination is no hot key.
    """
    rows = None
    for name in tables:
        marked = tables[name].select(*cols, *[F.lit(int(n == name)).cast("long").alias(f"n_{n}") for n in tables])
        rows = marked if rows is None else rows.unionByName(marked)
    counts = [f"n_{n}" for n in tables]
    held = rows.groupBy(*cols).agg(*[F.sum(n).alias(n) for n in counts])
    return held.where(F.least(*counts) != F.greatest(*counts))
