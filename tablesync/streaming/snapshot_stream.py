"""Keep a target current from a stream of snapshot rows.

Rows of one load number form one complete snapshot, but they may arrive over
many micro-batches, mixed with other loads and late.  No extraction time can tell
that a load is complete, so the loader never guesses: it stages every micro-batch
and applies loads only after the stream has delivered all that is there, up to the
load that the caller names as the last complete one (by default every staged load).
When rows arrive for a load that was applied already, the store goes back to the
version before it, and that load and all later ones are applied again, now whole.

Loads are applied in ascending order by an ``apply(store, load_no, rows)``
callable (the replay rules) and published to a
:class:`~tablesync.sources.store.VersionStore`.  The stream's checkpoint keeps
its offsets, a batch that runs again overwrites its own staging folder, and the
store records the last applied load, so a restart skips no load and repeats none
without need.  Applying a load lists and reads only its own staging partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablesync.sources.store import VersionStore


class SnapshotStreamLoader:
    """Stage streamed snapshot rows and apply complete loads to a version store."""

    def __init__(self, spark: SparkSession, store: VersionStore, apply: Callable, work_dir: str, *, load_col: str = "load_no"):
        self.spark = spark
        self.store = store
        self.apply = apply
        self.staging = f"{work_dir.rstrip('/')}/staging"
        self.checkpoint = f"{work_dir.rstrip('/')}/stream-checkpoint"
        self.load_col = load_col

    def _staged(self, batch: str = "*") -> set[int]:
        """Load numbers with staged rows, from folder names alone."""
        found = self.store._fs().globStatus(self.store._path(f"{self.staging}/batch={batch}/{self.load_col}=*"))
        return {int(status.getPath().getName().partition("=")[2]) for status in found or []}

    def _applied(self) -> int:
        done = self.store.latest()
        return done.version if done else 0

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        batch.write.mode("overwrite").partitionBy(self.load_col).parquet(f"{self.staging}/batch={name}")
        late = [k for k in self._staged(name) if k <= self._applied()]
        if late:
            known = [c.version for c in self.store.history() if c.version < min(late)]
            self.store.go_back(max(known, default=0))

    def run(self, stream: DataFrame, complete: int | None = None) -> VersionStore:
        """Stage everything available, then apply the staged loads up to number ``complete``."""
        query = (
            stream.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        applied = self._applied()
        for k in sorted(self._staged()):
            if applied < k and (complete is None or k <= complete):
                reader = self.spark.read.schema(stream.schema).option("basePath", self.staging)
                self.apply(self.store, k, reader.parquet(f"{self.staging}/batch=*/{self.load_col}={k}").select(*stream.columns))
        return self.store


def snapshot_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path``, one file or a folder of part files, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a plain path must be a folder, a pattern may match either
