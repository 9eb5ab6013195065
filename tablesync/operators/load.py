"""Snapshot loads: compare a complete source extract with a target and apply it.

One full outer equi-join classifies every key:

* ``INSERT``    -- key only in the source.
* ``UPDATE``    -- key on both sides and the change test says changed.
* ``REVIVE``    -- key on both sides, target flagged deleted, and revival on.
* ``SAME``      -- key on both sides, unchanged.
* ``MISSING``   -- key only in the target (removed, or flagged on soft deletes).
* ``AMBIGUOUS`` -- the key is on two different source rows, or two target
  rows; its source rows are quarantined and its target rows left alone.

Rows with a null key never match anything: source ones are inserted, target
ones are missing.  They bypass the join, so the usual hot key (null names)
never lands in one join partition.  Both sides are first aggregated by key
with ``min``/``max`` of the row, which dedupes repeated rows, detects
ambiguity and partially aggregates hot keys before the shuffle; the two
aggregates share their hash partitioning, so the join adds no exchange.

:func:`sync_table` matches on a natural key and numbers new rows with its own
surrogate keys; :func:`merge_table` matches on a key shared with the source.
Both return a :class:`LoadResult` with the new target, the change set (or
action log) and the quarantined source rows.  Note that the source is taken as
complete: an empty or partial source removes (or flags) the rest of the target.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.compare import change_test, fold_case_rtrim
from tablesync.functions.fingerprint import fingerprint
from tablesync.operators.keys import assign_keys_counted

INSERT, UPDATE, REVIVE, SAME, MISSING, AMBIGUOUS = "INSERT", "UPDATE", "REVIVE", "SAME", "MISSING", "AMBIGUOUS"

BROADCAST_KEYS = 100_000
"""Ambiguous keys up to which a load looks for their rows without a shuffle."""


@dataclass
class LoadResult:
    """Outputs of one load.  ``changes`` is the change set or action log.

    A merge also gives ``images``: the key of every row it wrote or removed, with the
    values ``before`` and ``after`` (null where there was no row or is none now).
    """

    target: DataFrame
    changes: DataFrame
    quarantine: DataFrame
    high_water: int | None = None
    images: DataFrame | None = None
    cached: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Drop the cached classification once every output has been written."""
        for df in self.cached:
            df.unpersist()
        self.cached.clear()


@dataclass
class Classified:
    """The classified join: one row per key decision, plus the key helpers."""

    rows: DataFrame
    key_names: list[str]
    target_keyed: DataFrame | None
    key_exprs: list[Column]


def _unique(cols: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return seen


def _all_not_null(cols: Sequence[Column]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull()
    return cond


def classify(
    source: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    tracked: Sequence[str],
    *,
    source_cols: Sequence[str],
    compare: str | Callable[[Column, Column], Column] = "null_safe",
    target_unique: bool = False,
    revive: bool = False,
    status_col: str = "status",
    collation: str | None = None,
) -> Classified:
    """Classify every source and target row by key; see the module docstring.

    ``compare`` is a change-test name or a function of the source and target
    structs returning a boolean Column.  ``collation='lcase_rtrim'`` compares
    keys and values ignoring case and trailing U+0020 spaces.
    """
    if collation not in (None, "lcase_rtrim"):
        raise ValueError(f"unsupported collation {collation!r}")
    norm = fold_case_rtrim if collation else (lambda c: c)
    key_names = [f"_k{i}" for i in range(len(keys))]
    src_keys = [norm(F.col(k)) for k in keys]
    payload = _unique(source_cols)

    src_keyed = source.where(_all_not_null(src_keys))
    src_loose = source.where(~_all_not_null(src_keys))
    row = F.struct(*[F.col(c) for c in payload])
    if collation:
        cmp_row = F.struct(*[norm(F.col(c)) if c in tracked else F.col(c) for c in payload])
        pick = F.struct(cmp_row.alias("c"), row.alias("v"))
    else:
        pick = F.struct(row.alias("c"))
    by_key = src_keyed.groupBy(*[e.alias(n) for e, n in zip(src_keys, key_names)]).agg(
        F.min(pick).alias("_lo"), F.max(pick).alias("_hi")
    )
    s_value = F.col("_lo.v") if collation else F.col("_lo.c")
    by_key = by_key.select(
        *key_names,
        s_value.alias("s"),
        (~F.col("_lo.c").eqNullSafe(F.col("_hi.c"))).alias("_s_amb"),
    )

    tgt_keyed = None
    tgt_key_exprs: list[Column] = []
    if target is not None:
        tgt_key_exprs = [norm(F.col(k)) for k in keys]
        tgt_keyed = target.where(_all_not_null(tgt_key_exprs))
        tgt_loose = target.where(~_all_not_null(tgt_key_exprs))
        t_row = F.struct(*[F.col(c) for c in target.columns])
        keyed_cols = [e.alias(n) for e, n in zip(tgt_key_exprs, key_names)]
        if target_unique:
            t_side = tgt_keyed.select(*keyed_cols, F.lit(1).cast("long").alias("_t_n"), t_row.alias("t"))
        else:
            t_side = tgt_keyed.groupBy(*keyed_cols).agg(
                F.count(F.lit(1)).alias("_t_n"), F.min(t_row).alias("t")
            )
        joined = by_key.join(t_side, key_names, "full")
    else:
        joined = by_key.withColumn("_t_n", F.lit(None).cast("long")).withColumn("t", F.lit(None))

    if target is None:
        tracked_t: list[Column] | None = None
    else:
        tracked_t = [F.col(f"t.{c}") for c in tracked]
    tracked_s = [F.col(f"s.{c}") for c in tracked]
    if callable(compare):
        test_pair = compare(F.col("s"), F.col("t")) if target is not None else F.lit(False)
        test_vs_null_s = compare(F.col("s"), None)
        test_vs_null_t = compare(None, F.col("t")) if target is not None else F.lit(False)
    else:
        test = change_test(compare)
        s_cmp = [norm(c) for c in tracked_s]
        t_cmp = [norm(c) for c in tracked_t] if tracked_t is not None else None
        test_pair = test(s_cmp, t_cmp) if t_cmp is not None else F.lit(False)
        test_vs_null_s = test(s_cmp, None)
        test_vs_null_t = test(None, t_cmp) if t_cmp is not None else F.lit(False)

    s_in, t_in = F.col("s").isNotNull(), F.col("t").isNotNull()
    ambiguous = (s_in & F.coalesce(F.col("_s_amb"), F.lit(False))) | (t_in & F.coalesce(F.col("_t_n") > 1, F.lit(False)))
    both = s_in & t_in
    if target is not None and revive:
        revived = F.coalesce(F.col(f"t.{status_col}") == "D", F.lit(False))
    else:
        revived = F.lit(False)
    case = (
        F.when(ambiguous, AMBIGUOUS)
        .when(both & revived, REVIVE)
        .when(both & test_pair, UPDATE)
        .when(both, SAME)
        .when(s_in, INSERT)
        .otherwise(MISSING)
    )
    changed = (
        F.when(both, test_pair).when(s_in, test_vs_null_s).otherwise(test_vs_null_t).cast("int")
    )
    decided = joined.select(*key_names, "s", "t", "_t_n", case.alias("_case"), changed.alias("_changed"))

    s_schema = decided.schema["s"].dataType
    t_schema = decided.schema["t"].dataType
    loose = src_loose.select(*payload).distinct().select(
        *[F.lit(None).alias(n) for n in key_names],
        F.struct(*[F.col(c) for c in payload]).cast(s_schema).alias("s"),
        F.lit(None).cast(t_schema).alias("t"),
        F.lit(None).cast("long").alias("_t_n"),
        F.lit(INSERT).alias("_case"),
    ).withColumn("_changed", test_vs_null_s.cast("int"))
    rows = decided.unionByName(loose)
    if target is not None:
        t_loose = tgt_loose.select(
            *[F.lit(None).alias(n) for n in key_names],
            F.lit(None).cast(s_schema).alias("s"),
            F.struct(*[F.col(c) for c in target.columns]).cast(t_schema).alias("t"),
            F.lit(1).cast("long").alias("_t_n"),
            F.lit(MISSING).alias("_case"),
        ).withColumn("_changed", test_vs_null_t.cast("int"))
        rows = rows.unionByName(t_loose)
    return Classified(rows, key_names, tgt_keyed, tgt_key_exprs)


def _rows_of_keys(rows: DataFrame, keys: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose key is in ``keys``; few keys go to every task, so that the rows need no shuffle."""
    few = keys.count() <= BROADCAST_KEYS
    return rows.join(F.broadcast(keys) if few else keys, names, "left_semi")


def ambiguous_target_rows(c: Classified) -> DataFrame | None:
    """Target rows of keys held by several target rows: returned unchanged."""
    if c.target_keyed is None:
        return None
    multi = c.rows.where((F.col("_case") == AMBIGUOUS) & (F.col("_t_n") > 1)).select(*c.key_names)
    keyed = c.target_keyed.select("*", *[e.alias(n) for e, n in zip(c.key_exprs, c.key_names)])
    return _rows_of_keys(keyed, multi, c.key_names).drop(*c.key_names)


def quarantined(source: DataFrame, c: Classified, keys: Sequence[str], collation: str | None) -> DataFrame:
    """Distinct source rows set aside because their key is ambiguous."""
    norm = fold_case_rtrim if collation else (lambda x: x)
    amb = c.rows.where((F.col("_case") == AMBIGUOUS) & F.col("s").isNotNull()).select(*c.key_names)
    keyed = source.select("*", *[norm(F.col(k)).alias(n) for k, n in zip(keys, c.key_names)])
    return _rows_of_keys(keyed, amb, c.key_names).drop(*c.key_names).distinct()


def _high_water(target: DataFrame | None, key: str, given: int | None) -> int:
    if given is not None:
        return given
    if target is None:
        return 0
    top = target.agg(F.max(key)).first()[0]
    return int(top) if top is not None else 0


def _check_unique_names(source: DataFrame, cols: Sequence[str]) -> None:
    missing = [c for c in cols if c not in source.columns]
    if missing:
        raise ValueError(f"source lacks columns {missing}")


def sync_table(
    source: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    tracked: Sequence[str],
    *,
    source_id: str = "sk",
    target_id: str = "sk",
    compare: str = "null_safe",
    on_missing: str = "delete",
    revive: bool = False,
    collation: str | None = None,
    status_col: str = "status",
    high_water: int | None = None,
) -> LoadResult:
    """Natural-key sync of a target that numbers its rows with its own keys.

    Matched pairs keep the target's key; new rows get ``high_water + 1, ...``
    in ascending ``source_id``, ties by ``tracked``.  ``high_water`` defaults
    to the target's highest key; pass the stored mark so keys of removed rows
    are never reused.  ``on_missing`` is ``"delete"`` or ``"flag"`` (status
    ``D``, values kept).  The change set has ``action, src_sk, tgt_sk,
    changed``; flagged rows are reported as ``DELETE`` on every load.
    """
    if on_missing not in ("delete", "flag"):
        raise ValueError("on_missing must be 'delete' or 'flag'")
    cols = _unique([source_id, *keys, *tracked])
    _check_unique_names(source, cols)
    c = classify(
        source, target, keys, tracked, source_cols=cols, compare=compare,
        revive=revive, status_col=status_col, collation=collation,
    )
    rows = c.rows.persist(StorageLevel.MEMORY_AND_DISK)
    c.rows = rows
    start = _high_water(target, target_id, high_water)
    target_cols = target.columns if target is not None else [target_id, *_unique(tracked), status_col]
    case = F.col("_case")

    new_rows = rows.where(case == INSERT).select("s.*")
    keyed, n_new = assign_keys_counted(
        new_rows, [F.col(source_id).asc_nulls_first(), *[F.col(t).asc_nulls_first() for t in tracked]],
        start=start, name="_new_key",
    )
    inserted = keyed.select(
        *[
            F.col("_new_key").alias(col) if col == target_id
            else F.lit("I").alias(col) if col == status_col
            else (F.col(col) if col in tracked else F.lit(None)).alias(col)
            for col in target_cols
        ]
    )
    if target is not None:
        kept_case = [SAME, UPDATE, REVIVE, AMBIGUOUS] + ([MISSING] if on_missing == "flag" else [])
        kept = rows.where(case.isin(kept_case) & (F.col("_t_n") == 1))
        updating = case.isin(UPDATE, REVIVE)
        projected = []
        for col in target_cols:
            t_val = F.col(f"t.{col}")
            if col == status_col:
                expr = F.when(updating, F.lit("U")).when(case == MISSING, F.lit("D")).otherwise(t_val)
            elif col in tracked:
                expr = F.when(updating, F.col(f"s.{col}")).otherwise(t_val)
            else:
                expr = t_val
            projected.append(expr.alias(col))
        existing = kept.select(*projected)
        multi = ambiguous_target_rows(c)
        out = existing.unionByName(multi.select(*target_cols)).unionByName(inserted)
    else:
        out = inserted
    next_mark = start + n_new

    changes = rows.where(case.isin(INSERT, UPDATE, REVIVE, MISSING)).select(
        F.when(case == MISSING, F.lit("DELETE")).when(case == INSERT, F.lit("INSERT")).otherwise(F.lit("UPDATE")).alias("action"),
        F.col(f"s.{source_id}").alias("src_sk"),
        F.col(f"t.{target_id}").alias("tgt_sk") if target is not None else F.lit(None).cast("long").alias("tgt_sk"),
        F.col("_changed").alias("changed"),
    )
    q = quarantined(source, c, keys, collation)
    return LoadResult(out, changes, q, high_water=next_mark, cached=[rows])


def merge_table(
    source: DataFrame,
    target: DataFrame | None,
    key: str,
    tracked: Sequence[str],
    *,
    compare: str = "null_safe",
    on_missing: str = "delete",
    revive: bool = False,
    status_col: str = "status",
    fingerprint_col: str | None = None,
    collation: str | None = None,
) -> LoadResult:
    """Three-way merge on a key the source and target share.

    ``collation='lcase_rtrim'`` lets the change test ignore case and trailing
    spaces; which source rows count as different stays exact.

    ``compare='stored_checksum'`` compares the fingerprint of the source row
    (key and ``tracked``) with ``fingerprint_col`` stored in the target; a null
    stored value never counts as changed.  Under every test, inserted and updated
    rows store a fresh fingerprint when ``fingerprint_col`` is given.  A key with
    two different source rows is quarantined and leaves its target row, if there
    is one, unchanged.  ``on_missing='flag'`` sets status ``D`` once on target
    rows missing from the source; rows already ``D`` or with a null status are
    left exactly as they are.  The action log has the action, the source's
    values and ``tgt_<key>``; a removed row is logged as ``DELETE`` and a newly
    flagged one as ``UPDATE``, both without source values.
    """
    if on_missing not in ("delete", "flag"):
        raise ValueError("on_missing must be 'delete' or 'flag'")
    cols = _unique([key, *tracked])
    _check_unique_names(source, cols)
    fp_cols = [key, *tracked]
    if compare == "stored_checksum":
        if not fingerprint_col:
            raise ValueError("compare='stored_checksum' needs fingerprint_col")

        def stored(s: Column, t: Column | None) -> Column:
            if t is None or s is None:
                return F.lit(True)
            stored_fp = t[fingerprint_col]
            return F.coalesce(stored_fp.isNotNull() & (stored_fp != fingerprint([s[c] for c in fp_cols])), F.lit(False))

        test: str | Callable = stored
    elif collation == "lcase_rtrim":

        def folded(s: Column | None, t: Column | None) -> Column:
            return change_test(compare)(*(None if row is None else [fold_case_rtrim(row[c]) for c in tracked] for row in (s, t)))

        test = folded
    elif collation:
        raise ValueError(f"unsupported collation {collation!r}")
    else:
        test = compare
    c = classify(
        source, target, [key], tracked, source_cols=cols, compare=test,
        target_unique=True, revive=revive, status_col=status_col,
    )
    rows = c.rows.persist(StorageLevel.MEMORY_AND_DISK)
    c.rows = rows
    case = F.col("_case")
    target_cols = target.columns if target is not None else (
        [key, *_unique(tracked), status_col] + ([fingerprint_col] if fingerprint_col else [])
    )
    if target is not None:
        t_status = F.col(f"t.{status_col}")
        newly_flagged = (case == MISSING) & t_status.isNotNull() & (t_status != "D")
    else:
        t_status = F.lit(None)
        newly_flagged = F.lit(False)
    keep = [INSERT, SAME, UPDATE, REVIVE, AMBIGUOUS] + ([MISSING] if on_missing == "flag" else [])
    writing = case.isin(INSERT, UPDATE, REVIVE)
    projected = []
    for col in target_cols:
        t_val = F.col(f"t.{col}") if target is not None else F.lit(None)
        if col == key:
            expr = F.when(case == INSERT, F.col(f"s.{col}")).otherwise(t_val)
        elif col == status_col:
            expr = (
                F.when(case == INSERT, F.lit("I"))
                .when(case.isin(UPDATE, REVIVE), F.lit("U"))
                .when(newly_flagged, F.lit("D"))
                .otherwise(t_status)
            )
        elif col in tracked:
            expr = F.when(writing, F.col(f"s.{col}")).otherwise(t_val)
        elif fingerprint_col and col == fingerprint_col:
            fresh = fingerprint([F.col(f"s.{k}") for k in fp_cols])
            expr = F.when(writing, fresh).otherwise(t_val)
        else:
            expr = F.when(case == INSERT, F.lit(None)).otherwise(t_val)
        projected.append(expr.alias(col))
    targetless = (case == AMBIGUOUS) & F.col("_t_n").isNull()  # quarantined, with no target row to keep
    out = rows.where(case.isin(keep) & ~targetless).select(*projected)

    logged = case.isin(INSERT, UPDATE, REVIVE) | (
        (case == MISSING) & (F.lit(on_missing == "delete") | newly_flagged)
    )
    action = F.when(case == INSERT, F.lit("INSERT")).when(case == MISSING, F.lit(
        "DELETE" if on_missing == "delete" else "UPDATE")).otherwise(F.lit("UPDATE"))
    changes = rows.where(logged).select(
        action.alias("action"),
        *[F.col(f"s.{c2}").alias(c2) for c2 in cols],
        (F.col(f"t.{key}") if target is not None else F.lit(None).cast(source.schema[key].dataType)).alias(f"tgt_{key}"),
    )
    q = quarantined(source, c, [key], None)
    row = rows.where(logged)
    images = row.select(
        F.coalesce(F.col(f"s.{key}"), F.col(f"t.{key}")).alias(key) if target is not None else F.col(f"s.{key}").alias(key),
        (F.when(F.col("t").isNotNull(), F.struct(*[F.col(f"t.{c2}").alias(c2) for c2 in target_cols])) if target is not None else F.lit(None)).alias("before"),
        F.when(F.col("s").isNotNull(), F.struct(*[F.col(f"s.{c2}").alias(c2) for c2 in _unique(tracked)])).alias("after"),
    )
    return LoadResult(out, changes, q, images=images, cached=[rows])


def undo_merge(target: DataFrame, images: DataFrame, key: str) -> DataFrame:
    """``target`` as it was before the merge that left ``images``, with ``conflict``.

    Rows that the merge inserted go, those it updated or removed return with all
    their old values.  A row whose values are no longer those that the merge wrote
    was edited since: it stays as it is and is marked as a conflict.  Rows that the
    merge left alone stay as they are now.  Written rows that are gone by now were
    removed since; updated ones return.
    """
    now = target.select(F.col(key).alias("_key"), F.struct(*target.columns).alias("now"))
    joined = now.join(images, F.col("_key") == F.col(key), "full")
    written = images.schema["after"].dataType.names
    edited = F.lit(False)
    for c in written:
        edited |= ~F.col(f"now.{c}").eqNullSafe(F.col(f"after.{c}"))
    conflict = F.col("now").isNotNull() & F.col("after").isNotNull() & edited
    stays = conflict | F.col(key).isNull()
    values = [F.when(stays, F.col(f"now.{c}")).otherwise(F.col(f"before.{c}")).alias(c) for c in target.columns]
    return joined.where(stays | F.col("before").isNotNull()).select(*values, conflict.alias("conflict"))
