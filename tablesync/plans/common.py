"""Shared pieces of the contact jobs: inputs, load times and publishing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.operators.load import LoadResult
from tablesync.operators.validate import count_mismatches
from tablesync.session import published_folder
from tablesync.sources.snapshot import SNAPSHOT_SCHEMA, latest_load, load_rows, read_checked, read_table, table_path
from tablesync.sources.store import VersionStore

NAMES = ["first_name", "last_name"]
TRACKED = ["first_name", "last_name", "email"]
TARGET_COLUMNS = ["sk", "first_name", "last_name", "email", "status"]
HISTORY_COLUMNS = ["sk", "first_name", "last_name", "email", "status", "valid_from", "valid_to", "is_current"]
LOG_COLUMNS = ["action", "sk", "first_name", "last_name", "email", "tgt_sk"]


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked source extracts, checked against their declared schema."""
    return read_checked(spark, table_path(data_dir, "contact_snapshot"), SNAPSHOT_SCHEMA)


def latest_source(spark: SparkSession, data_dir: str) -> tuple[int, DataFrame]:
    """Load number and rows of the newest extract."""
    snaps = snapshots(spark, data_dir)
    k = latest_load(snaps)
    return k, load_rows(snaps, k)


def load_time(spark: SparkSession, data_dir: str, load_no: int) -> dt.datetime:
    """The load time of a load: ``as_of`` of its one succeeded run."""
    runs = read_table(spark, data_dir, "load_runs").where(
        (F.col("load_no") == load_no) & (F.col("outcome") == "succeeded")
    )
    found = runs.select("as_of").limit(2).collect()
    if len(found) != 1:
        raise ValueError(f"load {load_no} needs exactly one succeeded run, found {len(found)}")
    return found[0]["as_of"]


def contact_mismatches(source: DataFrame, target: DataFrame, mirror: DataFrame, history: DataFrame) -> DataFrame:
    """Contacts that an extract and the live rows of the three targets do not hold equally often."""
    live = F.coalesce(F.col("status") != "D", F.lit(True))
    tables = {
        "source": source.select("sk", *TRACKED).distinct(),
        "target": target.where(live),
        "mirror": mirror.where(live),
        "history": history.where(F.col("is_current") == "Y"),
    }
    return count_mismatches(tables, TRACKED)


def publish_result(
    spark: SparkSession, job: str, version: int, result: LoadResult, store: VersionStore | None = None
) -> tuple[VersionStore, object]:
    """Publish target, change set and quarantine of a load as one version."""
    store = store or VersionStore(spark, published_folder(spark, job))
    try:
        commit = store.publish(
            version,
            {"target": result.target, "changes": result.changes, "quarantine": result.quarantine},
            meta={"high_water": result.high_water},
        )
    finally:
        result.release()
    return store, commit
