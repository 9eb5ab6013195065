"""Load jobs: the latest contact extract applied to the stored targets.

* merges match the shared key ``sk`` against ``contact_mirror``;
* syncs match the natural key (first_name, last_name) against
  ``contact_target``, which numbers rows with its own keys;
* type-2 loads keep every version in ``contact_dim``.

Each job quarantines ambiguous source rows, writes its change set or action log
and publishes the new target as a whole version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cleanse import clean_columns
from tablesync.functions.compare import change_test
from tablesync.functions.fingerprint import fingerprint
from tablesync.operators.load import INSERT, MISSING, UPDATE, classify, merge_table, sync_table
from tablesync.operators.scd2 import scd2_load
from tablesync.plans.common import (
    HISTORY_COLUMNS, LOG_COLUMNS, NAMES, TARGET_COLUMNS, TRACKED, contact_mismatches, latest_source,
    load_rows, load_time, publish_result, snapshots,
)
from tablesync.session import published_folder
from tablesync.sources.snapshot import read_table
from tablesync.sources.store import VersionStore


def _merge(spark, data_dir, job, part="target", columns=TARGET_COLUMNS, source=None, **options) -> DataFrame:
    k, src = latest_source(spark, data_dir)
    if source is not None:
        src = source(src)
    mirror = read_table(spark, data_dir, "contact_mirror")
    result = merge_table(src, mirror, "sk", TRACKED, fingerprint_col="fingerprint", **options)
    store, commit = publish_result(spark, job, k, result)
    return store.read(part, commit).select(*columns)


def merge_null_safe_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-key merge, null-safe change test, target rows missing from the source removed."""
    return _merge(spark, data_dir, "merge_null_safe_hard")


def merge_not_equal_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-key merge whose per-column inequality misses changes to or from null."""
    return _merge(spark, data_dir, "merge_not_equal_hard", compare="not_equal")


def merge_concat_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-key merge comparing undelimited concatenations (null read as '')."""
    return _merge(spark, data_dir, "merge_concat_hard", compare="concat")


def merge_checksum_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-key merge comparing 64-bit row hashes computed on both sides."""
    return _merge(spark, data_dir, "merge_checksum_hard", compare="checksum")


def merge_stored_checksum_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-key merge against the fingerprint stored in the target, refreshed on write."""
    return _merge(
        spark, data_dir, "merge_stored_checksum_hard", columns=[*TARGET_COLUMNS, "fingerprint"],
        compare="stored_checksum",
    )


def merge_null_safe_soft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-key merge that flags missing target rows 'D' once instead of removing them."""
    return _merge(spark, data_dir, "merge_null_safe_soft", on_missing="flag")


def merge_null_safe_soft_revive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete merge that revives flagged rows whose key is back, changed or not."""
    return _merge(spark, data_dir, "merge_null_safe_soft_revive", on_missing="flag", revive=True)


def merge_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action log of the null-safe hard-delete merge: action and source values per affected row."""
    return _merge(spark, data_dir, "merge_null_safe_hard", part="changes", columns=LOG_COLUMNS)


def merge_soft_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action log of the soft-delete merge; a newly flagged row is an UPDATE without values."""
    return _merge(spark, data_dir, "merge_null_safe_soft", part="changes", columns=LOG_COLUMNS, on_missing="flag")


def clean_then_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse names and email to printable ASCII without outer spaces, then merge null-safely."""
    return _merge(
        spark, data_dir, "clean_then_merge",
        source=lambda df: clean_columns(df, TRACKED, ":print:", "KEEP STRIP"),
    )


def merge_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-key merge whose change test ignores case and trailing spaces."""
    return _merge(spark, data_dir, "merge_case_insensitive", collation="lcase_rtrim")


def initial_load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the shared-key target, with stored fingerprints, from load 1."""
    src = load_rows(snapshots(spark, data_dir), 1)
    result = merge_table(src, None, "sk", TRACKED, compare="stored_checksum", fingerprint_col="fingerprint")
    store, commit = publish_result(spark, "initial_load_merge", 1, result)
    return store.read("target", commit).select(*TARGET_COLUMNS, "fingerprint")


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new values side by side for every row the shared-key merge updates."""
    _, src = latest_source(spark, data_dir)
    mirror = read_table(spark, data_dir, "contact_mirror")
    c = classify(src, mirror, ["sk"], TRACKED, source_cols=["sk", *TRACKED], target_unique=True)
    return c.rows.where(F.col("_case") == UPDATE).select(
        F.col("s.sk").alias("sk"),
        *[F.col(f"t.{x}").alias(f"old_{x}") for x in TRACKED],
        *[F.col(f"s.{x}").alias(f"new_{x}") for x in TRACKED],
    )


def change_test_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every key on both sides, which of the four change tests call the pair changed."""
    _, src = latest_source(spark, data_dir)
    mirror = read_table(spark, data_dir, "contact_mirror")
    c = classify(src, mirror, ["sk"], TRACKED, source_cols=["sk", *TRACKED], target_unique=True)
    pairs = c.rows.where(F.col("s").isNotNull() & F.col("t").isNotNull() & (F.col("_case") != "AMBIGUOUS"))
    s = [F.col(f"s.{x}") for x in TRACKED]
    t = [F.col(f"t.{x}") for x in TRACKED]
    stored = F.col("t.fingerprint")
    fresh = fingerprint([F.col("s.sk"), *s])
    return pairs.select(
        F.col("s.sk").alias("sk"),
        change_test("null_safe")(s, t).cast("int").alias("null_safe"),
        change_test("not_equal")(s, t).cast("int").alias("not_equal"),
        change_test("concat")(s, t).cast("int").alias("concat"),
        F.coalesce(stored.isNotNull() & (stored != fresh), F.lit(False)).cast("int").alias("stored"),
    )


def _sync(spark, data_dir, job, part="target", columns=TARGET_COLUMNS, **options) -> DataFrame:
    k, src = latest_source(spark, data_dir)
    target = read_table(spark, data_dir, "contact_target")
    result = sync_table(src, target, NAMES, TRACKED, **options)
    store, commit = publish_result(spark, job, k, result)
    return store.read(part, commit).select(*columns)


def sync_null_safe_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key sync of the own-key target, null-safe test, missing contacts removed."""
    return _sync(spark, data_dir, "sync_null_safe_hard")


def sync_not_equal_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key sync whose per-column inequality is blind to changes to or from null."""
    return _sync(spark, data_dir, "sync_not_equal_hard", compare="not_equal")


def sync_concat_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key sync comparing undelimited concatenations (null read as '')."""
    return _sync(spark, data_dir, "sync_concat_hard", compare="concat")


def sync_checksum_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key sync comparing 64-bit row hashes computed on both sides."""
    return _sync(spark, data_dir, "sync_checksum_hard", compare="checksum")


def sync_null_safe_soft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key sync that keeps missing contacts, flagged 'D'."""
    return _sync(spark, data_dir, "sync_null_safe_soft", on_missing="flag")


def sync_null_safe_soft_revive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete sync that revives flagged contacts when they reappear, changed or not."""
    return _sync(spark, data_dir, "sync_null_safe_soft_revive", on_missing="flag", revive=True)


def sync_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural-key sync comparing strings without case and trailing spaces."""
    return _sync(spark, data_dir, "sync_case_insensitive", collation="lcase_rtrim")


def sync_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change set of the null-safe hard-delete sync: inserts, real updates and deletes."""
    return _sync(spark, data_dir, "sync_null_safe_hard", part="changes", columns=["action", "src_sk", "tgt_sk", "changed"])


def sync_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new values behind every insert, update and delete of the natural-key sync."""
    _, src = latest_source(spark, data_dir)
    c = classify(src, read_table(spark, data_dir, "contact_target"), NAMES, TRACKED, source_cols=["sk", *TRACKED])
    case = F.col("_case")
    return c.rows.where(case.isin(INSERT, UPDATE, MISSING)).select(
        F.when(case == MISSING, "DELETE").otherwise(case).alias("action"),
        F.col("s.sk").alias("src_sk"),
        F.col("t.sk").alias("tgt_sk"),
        *[F.col(f"t.{x}").alias(f"old_{x}") for x in TRACKED],
        *[F.col(f"s.{x}").alias(f"new_{x}") for x in TRACKED],
    )


def initial_load_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the own-key target from load 1, keys numbered from 1."""
    src = load_rows(snapshots(spark, data_dir), 1)
    result = sync_table(src, None, NAMES, TRACKED)
    store, commit = publish_result(spark, "initial_load_sync", 1, result)
    return store.read("target", commit).select(*TARGET_COLUMNS)


def _scd2(spark, data_dir, job, part="target", columns=HISTORY_COLUMNS, **options) -> DataFrame:
    k, src = latest_source(spark, data_dir)
    dim = read_table(spark, data_dir, "contact_dim")
    result = scd2_load(src, dim, NAMES, TRACKED, as_of=load_time(spark, data_dir, k), **options)
    store, commit = publish_result(spark, job, k, result)
    return store.read(part, commit).select(*columns)


def scd2_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 load of the latest extract into the contact history, null-safe test."""
    return _scd2(spark, data_dir, "scd2_null_safe")


def scd2_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 load comparing 64-bit row hashes of the source row and the current version."""
    return _scd2(spark, data_dir, "scd2_checksum", compare="checksum")


def scd2_case_insensitive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 load comparing names and values without case and trailing spaces."""
    return _scd2(spark, data_dir, "scd2_case_insensitive", collation="lcase_rtrim")


def scd2_revive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 load in which a deleted contact that returns unchanged continues its closed version."""
    return _scd2(spark, data_dir, "scd2_revive", reopen=True)


def scd2_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change set of the type-2 load against current versions."""
    return _scd2(spark, data_dir, "scd2_null_safe", part="changes", columns=["action", "src_sk", "tgt_sk", "changed"])


def initial_load_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """First type-2 load: the history built from load 1 at its load time."""
    src = load_rows(snapshots(spark, data_dir), 1)
    result = scd2_load(src, None, NAMES, TRACKED, as_of=load_time(spark, data_dir, 1))
    store, commit = publish_result(spark, "initial_load_scd2", 1, result)
    return store.read("target", commit).select(*HISTORY_COLUMNS)


def refresh_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring all three contact targets to the newest extract and list the contacts on which they still differ.

    The targets, their change sets and their quarantined rows are one version: readers
    see all of them refreshed or none.  What remains has an ambiguous key, or is back
    in the source and still flagged as deleted.
    """
    load_no, source = latest_source(spark, data_dir)
    stored = {name: read_table(spark, data_dir, f"contact_{name}") for name in ("target", "mirror", "dim")}
    results = {"dim": scd2_load(source, stored["dim"], NAMES, TRACKED, as_of=load_time(spark, data_dir, load_no))}
    results["target"] = sync_table(source, stored["target"], NAMES, TRACKED)
    results["mirror"] = merge_table(source, stored["mirror"], "sk", TRACKED, fingerprint_col="fingerprint")
    parts = {}
    for name, result in results.items():
        parts |= {name: result.target, f"{name}_changes": result.changes, f"{name}_quarantine": result.quarantine}
    store = VersionStore(spark, published_folder(spark, "refresh_all_targets"))
    try:
        commit = store.publish(load_no, parts, meta={f"{name}_high_water": r.high_water for name, r in results.items()})
    finally:
        for result in results.values():
            result.release()
    return contact_mismatches(source, *[store.read(name, commit) for name in stored])
