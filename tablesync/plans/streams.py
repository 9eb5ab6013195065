"""Streaming jobs: the contact extracts read as a stream, one load at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.plans.common import HISTORY_COLUMNS, TARGET_COLUMNS
from tablesync.plans.replay import load_times, merge_apply, read_history, scd2_apply_for, sync_apply
from tablesync.session import state_folder
from tablesync.sources.snapshot import SNAPSHOT_SCHEMA, table_path
from tablesync.sources.store import VersionStore
from tablesync.streaming.snapshot_stream import SnapshotStreamLoader, snapshot_stream


def _run(spark: SparkSession, data_dir: str, job: str, apply) -> VersionStore:
    work = state_folder(spark, job)
    store = VersionStore(spark, f"{work}/target")
    stream = snapshot_stream(spark, table_path(data_dir, "contact_snapshot"), SNAPSHOT_SCHEMA)
    return SnapshotStreamLoader(spark, store, apply, work).run(stream)


def stream_merge_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-key target kept current from the streamed extracts."""
    return _run(spark, data_dir, "stream_merge_loads", merge_apply).read("target").select(*TARGET_COLUMNS)


def stream_sync_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own-key target kept current from the streamed extracts."""
    return _run(spark, data_dir, "stream_sync_loads", sync_apply).read("target").select(*TARGET_COLUMNS)


def stream_scd2_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact history kept current from the streamed extracts."""
    store = _run(spark, data_dir, "stream_scd2_loads", scd2_apply_for(load_times(spark, data_dir)))
    return read_history(store).select(*HISTORY_COLUMNS)
