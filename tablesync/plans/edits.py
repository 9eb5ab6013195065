"""Table edits on the stored targets, each returning the edited table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.edits import append_rows as _append, delete_where as _delete, rows_missing_from, update_where as _update
from tablesync.plans.common import latest_source
from tablesync.sources.snapshot import LOAD_COLUMNS, read_table


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared-key target plus the latest extract's rows for contacts it lacks."""
    mirror = read_table(spark, data_dir, "contact_mirror")
    _, src = latest_source(spark, data_dir)
    missing = rows_missing_from(mirror, src, ["sk"]).select(*LOAD_COLUMNS)
    return _append(mirror, missing)


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-key target with emails normalised (stripped, lower-cased) where they differ."""
    target = read_table(spark, data_dir, "contact_target")
    norm = F.lower(F.trim(F.col("email")))
    return _update(target, F.col("email") != norm, {"email": norm})


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-key target without rows whose lower-cased email ends with '.invalid'."""
    target = read_table(spark, data_dir, "contact_target")
    return _delete(target, F.lower(F.col("email")).endswith(".invalid"))
