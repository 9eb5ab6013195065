"""Work on histories as a whole: build one from a feed, repair one, trace changes.

All of it groups rows by key and load time before any window, so a window holds at
most one row per load time of a key, however often the key's rows are repeated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.operators.intervals import merged_spans
from tablesync.operators.keys import assign_keys
from tablesync.operators.renames import best_pairs
from tablesync.operators.scd2 import END_OF_TIME, ntz_literal


def versions_at_load_times(
    feed: DataFrame, key: str, tracked: Sequence[str], load_times: Sequence[dt.datetime], updated_at: str = "updated_at"
) -> DataFrame:
    """Type-2 versions of a feed of changes, as each load time knew them.

    At a load time a key has the state of its newest row up to then.  A version
    opens where that state differs from the one at the load time before; null
    differs from every value.  A feed sends changes only, so nothing ever closes a
    key's last version.  Rows after the last load time are not known yet.
    """
    times = F.array(*[ntz_literal(t) for t in sorted(load_times)])
    first_known = F.array_min(F.filter(times, lambda t: t >= F.col(updated_at)))
    newest = (
        feed.withColumn("valid_from", first_known)
        .where(F.col("valid_from").isNotNull())
        .groupBy(key, "valid_from")
        .agg(F.max(F.struct(updated_at, F.struct(*tracked).alias("state"))).alias("row"))
        .select(key, "valid_from", "row.state")
    )
    by_time = Window.partitionBy(key).orderBy("valid_from")
    opened = newest.withColumn("before", F.lag("state").over(by_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    following = F.lead("valid_from").over(by_time)
    return opened.withColumn("following", following).select(
        key,
        *[F.col(f"state.{c}").alias(c) for c in tracked],
        F.when(F.col("following").isNull(), "I").otherwise("U").alias("status"),
        "valid_from",
        F.coalesce("following", ntz_literal(END_OF_TIME)).alias("valid_to"),
        F.when(F.col("following").isNull(), "Y").otherwise("N").alias("is_current"),
    )


def _loaded_states(snapshots: DataFrame, key: str, tracked: Sequence[str], loads: Sequence[int]) -> DataFrame:
    """Per load and key its state (``new``, null if two rows differ) and ``stay``, equal while no load lacks the key."""
    state = F.struct(*tracked)
    place = F.array_position(F.array(*[F.lit(k) for k in sorted(loads)]), F.col("load_no"))
    per_load = snapshots.groupBy("load_no", key).agg(F.min(state).alias("low"), F.max(state).alias("high"))
    stay = place - F.row_number().over(Window.partitionBy(key).orderBy("load_no"))
    clear = F.when(F.col("low").eqNullSafe(F.col("high")), F.col("low"))
    return per_load.select("load_no", key, clear.alias("new"), stay.alias("stay"))


def states_after_merges(snapshots: DataFrame, key: str, tracked: Sequence[str], loads: Sequence[int]) -> DataFrame:
    """``load_no, key, tracked``: what successive hard-delete merges leave in the target after each load.

    A load that lacks a key removes it; one with two different rows of a key leaves
    the key as it was.
    """
    so_far = Window.partitionBy(key, "stay").orderBy("load_no").rowsBetween(Window.unboundedPreceding, 0)
    known = _loaded_states(snapshots, key, tracked, loads).withColumn("state", F.last("new", ignorenulls=True).over(so_far))
    return known.where("state is not null").select("load_no", key, "state.*")


def joined_histories(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """One type-2 history of parents with each of their children, from ``valid_from, valid_to`` of both.

    A parent has null children while it has none.  Children of no parent are left out.
    Parents and children must each have one version for as long as their values stay;
    spans of time are compared, so neither side is repeated for every load.
    """
    states = [c for c in parents.columns if c not in ("valid_from", "valid_to")]
    values = [c for c in children.columns if c not in (key, "valid_from", "valid_to")]
    own = children.where(F.col(key).isNotNull()).withColumnsRenamed({"valid_from": "_from", "valid_to": "_to"})

    def meet(start: str, end: str) -> list[Column]:
        return [F.greatest("valid_from", start).alias("valid_from"), F.least("valid_to", end).alias("valid_to")]

    both = parents.join(own, key).select(*states, *values, *meet("_from", "_to"))

    line = Window.partitionBy(key).orderBy("_from")
    after = F.struct(F.col("_to").alias("gap_from"), F.lead("_from").over(line).alias("gap_to"))
    before = F.struct(F.lit(None).cast("timestamp_ntz").alias("gap_from"), F.col("_from").alias("gap_to"))
    covered = merged_spans(own, [key], "_from", "_to")
    gaps = covered.select(key, F.array(after, F.when(F.lag("_from").over(line).isNull(), before)).alias("gaps"))
    gaps = gaps.select(key, F.inline(F.array_compact("gaps")))
    nothing = [F.lit(None).cast(children.schema[c].dataType).alias(c) for c in values]
    alone = parents.join(gaps, key, "left").select(*states, *nothing, *meet("gap_from", "gap_to"))
    return both.unionByName(alone).where("valid_from < valid_to")


def attribute_changes(snapshots: DataFrame, key: str, tracked: Sequence[str], loads: Sequence[int]) -> DataFrame:
    """``load_no, key, column_name, old_value, new_value`` of every update that successive merges make.

    A row is compared with the values last loaded for its key.  A key that a load
    lacks is removed, so its return is an insert and gives no rows.  A load in which
    a key has two different rows leaves the key as it was.
    """
    earlier = Window.partitionBy(key, "stay").orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    pairs = (
        _loaded_states(snapshots, key, tracked, loads)
        .withColumn("old", F.last("new", ignorenulls=True).over(earlier))
        .where(F.col("new").isNotNull() & F.col("old").isNotNull())
    )
    columns = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"))
        for c in tracked
    ]
    return (
        pairs.select("load_no", key, F.explode(F.array(*columns)).alias("c"))
        .select("load_no", key, "c.*")
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


@dataclass
class RepairResult:
    """``history`` after the repair; ``removed`` versions with the key that stays; ``ambiguous`` keys."""

    history: DataFrame
    removed: DataFrame
    ambiguous: DataFrame


def repair_history(history: DataFrame, keys: Sequence[str], value: str) -> RepairResult:
    """Drop doubled current versions and cut end times that reach into the next version.

    Of several current versions of a key the earliest stays.  Keys with two versions
    of the same start, or with current versions that differ in ``value``, are
    ambiguous: they are listed and left as they are, as are rows with a null key part.
    """
    keys = list(keys)
    current = F.coalesce(F.col("is_current") == "Y", F.lit(False))
    has_key = F.forall(F.array(*keys), lambda k: k.isNotNull())
    keyed = history.where(has_key)
    live = F.when(current, F.struct(value))
    ambiguous = (
        keyed.groupBy(*keys, "valid_from")
        .agg(F.count("*").alias("n"), F.min(live).alias("low"), F.max(live).alias("high"))
        .groupBy(*keys)
        .agg(F.max("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        .where((F.col("n") > 1) | ~F.col("low").eqNullSafe(F.col("high")))
        .select(*keys)
    )
    one_key = Window.partitionBy(*keys)
    stays = F.min(F.when(current, F.struct("valid_from", "sk"))).over(one_key)
    sound = keyed.join(ambiguous, keys, "left_anti").withColumn("stays", stays)
    doubled = current & (F.col("sk") != F.col("stays.sk"))
    following = F.lead("valid_from").over(one_key.orderBy("valid_from"))
    mended = (
        sound.where(~doubled)
        .withColumn("following", following)
        .withColumn("valid_to", F.when(~current & (F.col("valid_to") > F.col("following")), F.col("following")).otherwise(F.col("valid_to")))
    )
    untouched = history.where(~has_key).unionByName(keyed.join(ambiguous, keys, "left_semi").select(*history.columns))
    return RepairResult(
        mended.select(*history.columns).unionByName(untouched),
        sound.where(doubled).select("sk", F.col("stays.sk").alias("kept_sk")),
        ambiguous,
    )


def keep_version_keys(corrected: DataFrame, former: DataFrame, values: Sequence[str]) -> DataFrame:
    """``corrected`` with the keys that its versions had in ``former``, so that facts still find them.

    A former key goes to a version with the same values and the same start, else to one
    whose interval overlaps the former one; each is given once.  Versions beyond those
    get new keys above the highest former one.
    """
    state = F.struct(*values).alias("state")  # structs are equal if their nulls are
    nth = F.row_number().over(Window.partitionBy("state", "valid_from").orderBy("valid_to", "sk")).alias("nth")
    old = former.select(state, "valid_from", "valid_to", "sk").select("*", nth)
    new = corrected.select(state, "valid_from", "valid_to", "sk").select("*", nth)
    place = ["state", "valid_from", "nth"]
    matched = new.withColumnRenamed("sk", "new_sk").join(old.select(*place, F.col("sk").alias("old_sk")), place, "full")
    matched = matched.select("new_sk", "old_sk").checkpoint()
    sure = matched.where("new_sk is not null and old_sk is not null")
    a = old.join(matched.where("new_sk is null").select(F.col("old_sk").alias("sk")), "sk").select(F.col("sk").alias("old_sk"), "state", F.col("valid_from").alias("a_from"), F.col("valid_to").alias("a_to"))
    b = new.join(matched.where("old_sk is null").select(F.col("new_sk").alias("sk")), "sk").select(F.col("sk").alias("new_sk"), "state", "valid_from", "valid_to")
    across = a.join(b, "state").where("a_from < valid_to and valid_from < a_to").select("old_sk", "new_sk")
    known = sure.unionByName(best_pairs(across, ["old_sk"], ["new_sk"], ["old_sk", "new_sk"]))
    rows = corrected.withColumnRenamed("sk", "new_sk").join(known, "new_sk", "left")
    highest = former.agg(F.max("sk")).first()[0] or 0
    fresh = assign_keys(rows.where("old_sk is null").drop("old_sk"), ["valid_from", "new_sk"], start=highest)
    return rows.where("old_sk is not null").withColumnRenamed("old_sk", "sk").unionByName(fresh).select(*corrected.columns)
