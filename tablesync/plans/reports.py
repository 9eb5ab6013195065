"""Reports and checks over the contact tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.fingerprint import fingerprint
from tablesync.operators.discovery import natural_keys, rare_shapes
from tablesync.operators.keys import assign_keys
from tablesync.operators.scd2 import history_at, history_report as _history_report, integrity_problems
from tablesync.operators.validate import (
    changed_ids_per_load, fingerprint_collisions, natural_key_duplicates as _namesakes,
    snapshot_problems, stale_fingerprints as _stale, value_profile,
)
from tablesync.plans.common import NAMES, TRACKED, contact_mismatches, latest_source, snapshots
from tablesync.sources.snapshot import LOAD_COLUMNS, load_rows, read_snapshot as _read_snapshot, read_table, table_path

DIM_COLUMNS = ["sk", "first_name", "last_name", "email", "status", "valid_from", "valid_to", "is_current"]
RECONCILED_LOAD = 5  # the last load that the stored targets have seen
CONTACT_TABLES = ["contact_snapshot", "contact_target", "contact_mirror", "contact_dim", "contact_address"]
TEXT_COLUMNS = {
    "contact_snapshot": ["first_name", "last_name", "email"],
    "contact_address": ["address_line", "city", "country"],
}
REVIEW_INSTANT = dt.datetime(2026, 3, 15)


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest extract read with its declared schema, projected to the load columns."""
    return _read_snapshot(spark, table_path(data_dir, "contact_snapshot"))


def with_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct row of the latest extract with the stored-checksum fingerprint."""
    _, src = latest_source(spark, data_dir)
    return src.distinct().select(*LOAD_COLUMNS, fingerprint(LOAD_COLUMNS).alias("fingerprint"))


def stale_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-key target rows whose stored fingerprint is missing or out of date."""
    return _stale(read_table(spark, data_dir, "contact_mirror"), LOAD_COLUMNS)


def checksum_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """32-bit fingerprint prefixes shared by several distinct rows over all extracts."""
    return fingerprint_collisions(snapshots(spark, data_dir), LOAD_COLUMNS, hex_digits=8)


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of the latest extract numbered 1..n by sk, then values, nulls first."""
    _, src = latest_source(spark, data_dir)
    rows = src.distinct().select(*LOAD_COLUMNS)
    keyed = assign_keys(rows, [F.col(c).asc_nulls_first() for c in LOAD_COLUMNS], start=0, name="new_sk")
    return keyed.select("new_sk", *LOAD_COLUMNS)


def snapshot_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows a load must dedupe or quarantine, in every extract."""
    return snapshot_problems(snapshots(spark, data_dir))


def natural_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural keys of the latest extract shared by several source contacts."""
    _, src = latest_source(spark, data_dir)
    return _namesakes(src, NAMES, "sk")


def dirty_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How dirty each text column is before cleansing."""
    return value_profile(
        {
            "contact_snapshot": (snapshots(spark, data_dir), TRACKED),
            "contact_address": (read_table(spark, data_dir, "contact_address"), ["address_line", "city", "country"]),
        }
    ).select("table_name", "column_name", "n_rows", "n_null", "n_nonprint", "n_padded", "n_long", "n_changed")


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, contacts that appeared, disappeared or changed since the previous one."""
    return changed_ids_per_load(snapshots(spark, data_dir))


def history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version by natural key, then validity start, with its position."""
    return _history_report(read_table(spark, data_dir, "contact_dim").select(*DIM_COLUMNS), NAMES)


def dim_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions valid at the review instant, whatever their flags."""
    dim = read_table(spark, data_dir, "contact_dim")
    return history_at(dim, REVIEW_INSTANT).select("sk", "first_name", "last_name", "email", "valid_from", "valid_to")


def scd2_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of the contact history that break a type-2 rule."""
    return integrity_problems(read_table(spark, data_dir, "contact_dim"), NAMES)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts that the source extract and the three targets do not hold equally often."""
    source = load_rows(snapshots(spark, data_dir), RECONCILED_LOAD)
    return contact_mismatches(source, *[read_table(spark, data_dir, f"contact_{name}") for name in ("target", "mirror", "dim")])


def natural_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every smallest set of columns that identifies the rows of a contact table, to choose a match key.

    ``has_null`` warns of sets on which a load cannot match safely.
    """
    found = [
        (name, ",".join(columns), len(columns), has_null)
        for name in CONTACT_TABLES
        for columns, has_null in natural_keys(read_table(spark, data_dir, name))
    ]
    return spark.createDataFrame(found, "table_name string, column_set string, n_columns int, has_null boolean")


def value_shape_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare character shapes of names, e-mail and postal addresses, to find odd values and choose cleansing rules."""
    found = [
        rare_shapes(read_table(spark, data_dir, name), columns).select(F.lit(name).alias("table_name"), "*")
        for name, columns in TEXT_COLUMNS.items()
    ]
    return found[0].unionByName(found[1])
