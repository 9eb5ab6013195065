"""Type-2 history: every version of a row with its validity interval.

The history holds one row per version with ``valid_from``, ``valid_to`` (the
interval is ``[from, to)``) and an ``is_current`` flag; open versions end at
:data:`END_OF_TIME`.  A load matches the source against *current* versions
only, so closed history is never joined or shuffled and an unchanged snapshot
changes nothing.  Changed keys close their current version with status ``U``;
keys missing from the source close it with ``D``; new and changed keys open a
version with status ``I`` at the load time.  New versions are numbered after
the highest key so far: new keys first, then changed ones, each by ascending
source key.  One load time is fixed on the driver and used for the whole load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.functions.compare import fold_case_rtrim
from tablesync.operators.edits import with_defaults
from tablesync.operators.keys import assign_keys, assign_keys_counted
from tablesync.operators.load import (
    AMBIGUOUS, INSERT, MISSING, REVIVE, SAME, UPDATE, LoadResult, _all_not_null, _unique,
    ambiguous_target_rows, classify, quarantined,
)
from tablesync.session import checkpoint_root

END_OF_TIME = dt.datetime(9999, 12, 31, 23, 59, 59)


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal built from text, so no time zone ever shifts it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


@dataclass
class Scd2Result(LoadResult):
    """A type-2 load: ``target`` is the whole history; ``current`` holds the open
    versions after the load and ``closed_now`` the versions this load closed, so
    a store can keep closed history append-only."""

    current: DataFrame | None = None
    closed_now: DataFrame | None = None


def scd2_load(
    source: DataFrame,
    history: DataFrame | None,
    keys: Sequence[str],
    tracked: Sequence[str],
    *,
    as_of: dt.datetime,
    compare: str = "null_safe",
    source_id: str = "sk",
    key_col: str = "sk",
    status_col: str = "status",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    current_col: str = "is_current",
    high_water: int | None = None,
    not_before: dt.datetime | None = None,
    collation: str | None = None,
    reopen: bool = False,
) -> Scd2Result:
    """Apply one complete source snapshot to a type-2 history at ``as_of``.

    ``history`` may be the whole history or only its current versions (closed
    ones pass through untouched either way).  Raises ``ValueError`` before
    anything is computed when ``as_of`` is earlier than the latest
    ``valid_from`` -- or than ``not_before``, the previous load time, when the
    caller tracks it; with both ``high_water`` and ``not_before`` given the
    history is not scanned for them.  The change set lists ``INSERT`` (new
    key), ``UPDATE`` (changed current version) and ``DELETE`` (current version
    without a source row); ambiguous keys are quarantined.
    ``collation='lcase_rtrim'`` compares keys and values without case and trailing
    spaces.  With ``reopen``, a key whose newest version was closed as deleted and
    that returns with the same values continues that version, so its absence leaves
    no trace; the change set lists this as ``UPDATE``.  This needs the whole history.
    """
    top_key = 0
    latest = not_before
    if history is not None and (high_water is None or not_before is None):
        seen, top = history.agg(F.max(valid_from), F.max(key_col)).first()
        latest = max(x for x in (seen, not_before) if x is not None) if (seen or not_before) else None
        top_key = int(top) if top is not None else 0
    if latest is not None and as_of < latest:
        raise ValueError(f"load time {as_of} is earlier than the latest version start {latest}")
    cols = _unique([source_id, *keys, *tracked])
    is_current = F.coalesce(F.col(current_col) == "Y", F.lit(False)) if history is not None else None
    current = history.where(is_current) if history is not None else None
    reopen = reopen and history is not None
    if reopen:
        norm = fold_case_rtrim if collation else (lambda col: col)
        by_key = [norm(F.col(k)).alias(f"_k{i}") for i, k in enumerate(keys)]
        newest = F.max(F.struct(valid_from, key_col, F.struct(*history.columns).alias("row")))
        gone = (
            history.where(_all_not_null([F.col(k) for k in keys]))
            .groupBy(*by_key)
            .agg(F.max(is_current).alias("_live"), newest.alias("_last"))
            .where(~F.col("_live") & (F.col(f"_last.row.{status_col}") == "D"))
        )
        current = current.unionByName(gone.select("_last.row.*"))
    c = classify(source, current, keys, tracked, source_cols=cols, compare=compare, collation=collation)
    if reopen:
        c.rows = _returning(c.rows, current_col)
    rows = c.rows.persist(StorageLevel.MEMORY_AND_DISK)
    c.rows = rows
    start = high_water if high_water is not None else top_key
    stamp = ntz_literal(as_of)
    case = F.col("_case")
    hist_cols = history.columns if history is not None else [
        key_col, *_unique(tracked), status_col, valid_from, valid_to, current_col
    ]

    opening = rows.where(case.isin(INSERT, UPDATE)).select(
        F.when(case == INSERT, 0).otherwise(1).alias("_kind"), "s.*"
    )
    keyed, n_new = assign_keys_counted(
        opening,
        [F.col("_kind"), F.col(source_id).asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in tracked]],
        start=start,
        name="_new_key",
    )
    opened = with_defaults(
        keyed.select(F.col("_new_key").alias(key_col), *[F.col(t) for t in _unique(tracked)]),
        {status_col: "I", valid_from: stamp, valid_to: ntz_literal(END_OF_TIME), current_col: "Y"},
    )
    opened = opened.select(*[(F.col(c) if c in opened.columns else F.lit(None)).alias(c) for c in hist_cols])
    next_mark = start + n_new
    if history is None:
        out = current_after = opened
        closed_now = opened.limit(0)
    else:
        closing = case.isin(UPDATE, MISSING)
        kept = rows.where(case.isin(SAME, UPDATE, REVIVE, MISSING, AMBIGUOUS) & (F.col("_t_n") == 1))
        projected = []
        for col in hist_cols:
            t_val = F.col(f"t.{col}")
            if col == status_col:
                expr = F.when(case == UPDATE, F.lit("U")).when(case == MISSING, F.lit("D")).when(case == REVIVE, F.lit("I")).otherwise(t_val)
            elif col == valid_to:
                expr = F.when(closing, stamp).when(case == REVIVE, ntz_literal(END_OF_TIME)).otherwise(t_val)
            elif col == current_col:
                expr = F.when(closing, F.lit("N")).when(case == REVIVE, F.lit("Y")).otherwise(t_val)
            else:
                expr = t_val
            projected.append(expr.alias(col))
        kept_rows = kept.select(*projected, closing.alias("_closing"))
        closed_now = kept_rows.where(F.col("_closing")).drop("_closing")
        current_after = (
            kept_rows.where(~F.col("_closing")).drop("_closing")
            .unionByName(ambiguous_target_rows(c).select(*hist_cols))
            .unionByName(opened)
        )
        closed_history = history.where(~is_current).select(*hist_cols)
        if reopen:
            closed_history = closed_history.join(rows.where(case == REVIVE).select(F.col(f"t.{key_col}").alias(key_col)), key_col, "left_anti").select(*hist_cols)
        out = closed_history.unionByName(closed_now).unionByName(current_after)
    changes = rows.where(case.isin(INSERT, UPDATE, REVIVE, MISSING)).select(
        F.when(case == MISSING, F.lit("DELETE")).when(case == REVIVE, F.lit(UPDATE)).otherwise(case).alias("action"),
        F.col(f"s.{source_id}").alias("src_sk"),
        (F.col(f"t.{key_col}") if history is not None else F.lit(None).cast("long")).alias("tgt_sk"),
        F.col("_changed").alias("changed"),
    )
    q = quarantined(source, c, keys, collation)
    return Scd2Result(out, changes, q, high_water=next_mark, cached=[rows], current=current_after, closed_now=closed_now)


def _returning(rows: DataFrame, current_col: str) -> DataFrame:
    """Classified rows where closed versions took part: an unchanged one is revived, others stand aside."""
    case = F.col("_case")
    closed = F.col("t").isNotNull() & ~F.coalesce(F.col(f"t.{current_col}") == "Y", F.lit(False))
    aside = closed & (case != SAME)
    return rows.where(~closed | (case != MISSING)).select(
        *[c for c in rows.columns if c not in ("t", "_t_n", "_case")],
        F.when(~aside, F.col("t")).alias("t"),
        F.when(~aside, F.col("_t_n")).alias("_t_n"),
        F.when(closed & (case == SAME), REVIVE).when(closed & (case == UPDATE), INSERT).otherwise(case).alias("_case"),
    )


def history_at(history: DataFrame, at: dt.datetime, valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Versions valid at ``at``: ``valid_from <= at < valid_to``, flags ignored."""
    t = ntz_literal(at)
    return history.where((F.col(valid_from) <= t) & (t < F.col(valid_to)))


def history_report(history: DataFrame, keys: Sequence[str], valid_from: str = "valid_from", key_col: str = "sk") -> DataFrame:
    """All versions ordered by natural key, then validity start, then key, with 1-based ``pos``."""
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(valid_from).asc_nulls_first(), F.col(key_col).asc_nulls_first()]
    numbered = assign_keys(history, order, start=0, name="pos")
    return numbered.select("pos", *history.columns)


def integrity_problems(
    history: DataFrame,
    keys: Sequence[str],
    *,
    key_col: str = "sk",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    current_col: str = "is_current",
) -> DataFrame:
    """One row per (version key, problem) for versions that break a type-2 rule.

    * ``multiple_current`` -- its natural key has more than one current row.
    * ``overlap``          -- another non-empty version of its key intersects it.
    * ``flag_mismatch``    -- current but not open-ended, or open-ended but not current.
    * ``empty_interval``   -- ``valid_to <= valid_from``.

    Versions with a null key part take part only in the last two checks.
    Counting current rows is a partial aggregation, and overlaps come from
    :func:`overlapping_versions`, which splits hot keys, so a key holding
    much of the history costs no more than any other.
    """
    keyed = F.lit(True)
    for k in keys:
        keyed = keyed & F.col(k).isNotNull()
    current = F.coalesce(F.col(current_col) == "Y", F.lit(False))
    open_ended = F.col(valid_to) == ntz_literal(END_OF_TIME)
    rows = history.select(key_col, *keys, valid_from, valid_to, current.alias("_cur"), open_ended.alias("_open"), keyed.alias("_keyed"))

    per_row = rows.select(
        key_col,
        F.explode(
            F.array(
                F.when(F.col("_cur") != F.col("_open"), F.lit("flag_mismatch")),
                F.when(F.col(valid_to) <= F.col(valid_from), F.lit("empty_interval")),
            )
        ).alias("problem"),
    ).where(F.col("problem").isNotNull())

    with_key = rows.where(F.col("_keyed"))
    many = with_key.groupBy(*keys).agg(F.sum(F.col("_cur").cast("int")).alias("_n_cur")).where(F.col("_n_cur") > 1)
    multiple = with_key.join(many.select(*keys), list(keys), "left_semi").select(key_col, F.lit("multiple_current").alias("problem"))

    spans = with_key.where(F.col(valid_to) > F.col(valid_from))
    overlap = overlapping_versions(spans, keys, key_col=key_col, valid_from=valid_from, valid_to=valid_to).select(
        key_col, F.lit("overlap").alias("problem")
    )
    return per_row.unionByName(multiple).unionByName(overlap)


def overlapping_versions(
    spans: DataFrame,
    keys: Sequence[str],
    *,
    key_col: str = "sk",
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Version keys of non-empty versions that intersect another version of their key.

    In (key, start, end, version) order a version overlaps an earlier one when
    the largest end before it passes its start, and a later one when the next
    start comes before its end.  A global sort range-partitions that order, so
    a hot key is spread over many partitions instead of one task.  Each
    partition is scanned per (partition, key); what lies in other partitions
    comes from a per-(partition, key) summary of largest end and first start,
    which holds at most one row per partition for any key.  The sorted rows
    are checkpointed so their partition numbers stay fixed.
    """
    checkpoint_root(spans.sparkSession)
    ordered = (
        spans.select(key_col, *keys, valid_from, valid_to)
        .orderBy(*keys, valid_from, valid_to, key_col)
        .withColumn("_p", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    group = ["_p", *keys]
    across = Window.partitionBy(*keys).orderBy("_p")
    edges = (
        ordered.groupBy(*group)
        .agg(F.max(valid_to).alias("_p_to"), F.min(valid_from).alias("_p_from"))
        .select(
            *group,
            F.max("_p_to").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_to"),
            F.lead("_p_from").over(across).alias("_next_from"),
        )
    )
    inside = Window.partitionBy(*group).orderBy(valid_from, valid_to, key_col)
    before = F.greatest(F.max(valid_to).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.col("_prev_to"))
    after = F.coalesce(F.lead(valid_from).over(inside), F.col("_next_from"))
    hit = F.coalesce((before > F.col(valid_from)) | (after < F.col(valid_to)), F.lit(False))
    return ordered.join(edges, group).select(key_col, hit.alias("_hit")).where(F.col("_hit")).select(key_col)
