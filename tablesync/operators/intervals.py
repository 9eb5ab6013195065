"""Work on validity intervals: merge those that touch, and count what holds at every moment.

A group that holds much of the data never meets in one task: rows are aggregated by
their start first, and running sums go over a global sort with what each partition
adds carried to the next.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.session import checkpoint_root


def merged_spans(spans: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """``keys, start, end`` of the spans of each key that touch or overlap, as one each.

    Keys compare null-safely, and a null ``end`` means without end.
    """
    endless = F.max(F.col(end).isNull())
    one = spans.groupBy(*keys, start).agg(F.max(end).alias("_to"), endless.alias("_open"))
    before = Window.partitionBy(*keys).orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("_open").over(before), F.lit(False)) | F.coalesce(F.max("_to").over(before) >= F.col(start), F.lit(False))
    numbered = one.withColumn("_new", (~reached).cast("long"))
    numbered = numbered.withColumn("_span", F.sum("_new").over(Window.partitionBy(*keys).orderBy(start)))
    merged = numbered.groupBy(*keys, "_span").agg(F.min(start).alias(start), F.max("_to").alias("_to"), F.max("_open").alias("_open"))
    return merged.select(*keys, start, F.when(~F.col("_open"), F.col("_to")).alias(end))


def running_counts(spans: DataFrame, key: str, start: str, end: str, name: str = "n") -> DataFrame:
    """``key, at, name``: how many spans of a key hold from each moment at which that number changes."""
    steps = F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))
    changes = spans.select(key, F.inline(steps)).where("at is not null").groupBy(key, "at").agg(F.sum("step").alias("step")).where("step <> 0")
    checkpoint_root(spans.sparkSession)
    ordered = changes.orderBy(key, "at").withColumn("_p", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(key).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    carried = ordered.groupBy("_p", key).agg(F.sum("step").alias("_sum"))
    carried = carried.select(F.col("_p").alias("_q"), F.col(key).alias("_key"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = F.sum("step").over(Window.partitionBy("_p", key).orderBy("at"))
    same = (F.col("_p") == F.col("_q")) & F.col(key).eqNullSafe(F.col("_key"))
    return ordered.withColumn("_inside", inside).join(carried, same).select(key, "at", (F.col("_before") + F.col("_inside")).alias(name))


def live_spans(snapshots: DataFrame, key: str, load_times: dict[int, dt.datetime], literal) -> DataFrame:
    """``key, live_from, live_to``: when each key was in the newest snapshot; null is without end.

    ``literal`` turns a load time into a column.
    """
    order = sorted(load_times, key=load_times.__getitem__)

    def at(times: Sequence[dt.datetime | None]) -> Column:
        known = F.lit(None).cast("timestamp_ntz")
        for load_no, time in zip(order, times):
            known = F.when(F.col("load_no") == load_no, literal(time)).otherwise(known) if time else known
        return known

    times = [load_times[k] for k in order]
    held = snapshots.where(F.col("load_no").isin(order)).select(key, "load_no").distinct()
    held = held.select(key, at(times).alias("live_from"), at([*times[1:], None]).alias("live_to"))
    return merged_spans(held, [key], "live_from", "live_to")


def compact_history(history: DataFrame, values: Sequence[str], apart: Column) -> tuple[DataFrame, DataFrame]:
    """Merge versions with equal ``values`` whose intervals touch or overlap.

    Returns the history with ``n_versions``, and ``sk, kept_sk`` of each version that
    went into another.  A merged version has the key of the earliest one (ties: the
    lowest) and the end, status and flag of the latest (ties: the highest key).
    Versions for which ``apart`` holds, and empty intervals, stay as they are.
    """
    alone = apart | (F.col("valid_to") <= F.col("valid_from"))
    rows = history.where(~alone)
    last = F.max(F.struct("valid_to", "sk", "status", "is_current"))
    starts = rows.groupBy(*values, "valid_from").agg(F.min("sk").alias("sk"), last.alias("last"), F.count("*").alias("n"))
    line = Window.partitionBy(*values).orderBy("valid_from")
    reached = F.max("last.valid_to").over(line.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("valid_from")
    starts = starts.withColumn("_new", (~F.coalesce(reached, F.lit(False))).cast("long")).withColumn("_span", F.sum("_new").over(line))
    spans = starts.groupBy(*values, "_span").agg(F.min(F.struct("valid_from", "sk")).alias("first"), F.max("last").alias("last"), F.sum("n").alias("n_versions"))
    merged = spans.select(
        "first.sk", *values, "last.status", "first.valid_from", "last.valid_to", "last.is_current", "n_versions"
    )
    whole = Window.partitionBy(*values, "_span")
    known = starts.select(*[F.col(v).alias(f"_{v}") for v in values], F.col("valid_from").alias("_from"), F.min(F.struct("valid_from", "sk")).over(whole)["sk"].alias("kept_sk"))
    same = F.col("valid_from") == F.col("_from")
    for v in values:
        same &= F.col(v).eqNullSafe(F.col(f"_{v}"))
    replaced = rows.join(known, same).where("sk <> kept_sk").select("sk", "kept_sk")
    return merged.unionByName(history.where(alone).select(*merged.columns[:-1], F.lit(1).cast("long").alias("n_versions"))), replaced
