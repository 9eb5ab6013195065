"""A Merkle manifest: one hash for a whole table, and a proof for every row of it.

Rows are the leaves of a tree for each group, and the groups' roots those of one
more tree.  Eight neighbours at a time become one node of the next level.  On each
level a window hands every node its siblings by ``lag`` and ``lead`` at fixed
offsets, masked by the node's slot in its run and the run's length; the first child
of each run then hashes the run.  Windows span ``BLOCK`` nodes, a whole number of
runs, so a group that holds most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.staging import Staging
from tablesync.operators.keys import assign_keys

FANOUT = 8
BLOCK = FANOUT**3
BROADCAST_GROUPS = 100_000
"""Group tables of up to this many rows are sent to every task."""

_STEPS = "array<struct<left:string,right:string>>"


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 of the values as text, each led by its length in bytes; null is ``-``."""
    texts = [v.cast("string") for v in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def proof_hash(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf's to the root's children."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(path, leaf, lambda own, x: F.sha2(F.concat(x["left"], own, x["right"]), 256))


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Nodes with the hashes ``left`` and ``right`` of them in their runs."""
    slot = F.pmod("pos", F.lit(FANOUT))
    length = F.least(F.lit(FANOUT), F.col("width") - F.col("pos") + slot)
    line = Window.partitionBy("tree", F.floor(F.col("pos") / BLOCK)).orderBy("pos")
    before = [F.when(slot >= k, F.lag("hash", k).over(line)) for k in range(FANOUT - 1, 0, -1)]
    after = [F.when(slot + k < length, F.lead("hash", k).over(line)) for k in range(1, FANOUT)]
    return nodes.withColumns({"left": F.concat_ws("", *before), "right": F.concat_ws("", *after)})


def _parents(level: DataFrame) -> DataFrame:
    """The next level, from the first child of every run; a lone node passes unchanged."""
    above = F.floor(F.col("pos") / FANOUT)
    run = F.sha2(F.concat("hash", "right"), 256)
    return level.where(F.pmod("pos", F.lit(FANOUT)) == 0).select(
        "tree", above.alias("pos"), F.ceil(F.col("width") / FANOUT).alias("width"),
        F.when(F.col("width") > 1, run).otherwise(F.col("hash")).alias("hash"),
    )


def _below(level: DataFrame, above: DataFrame) -> DataFrame:
    """Nodes of a level with their path to the root, given that of their parents."""
    step = F.when(F.col("width") > 1, F.array(F.struct("left", "right"))).otherwise(F.array().cast(_STEPS))
    parents = above.select("tree", F.col("pos").alias("_up"), F.col("path").alias("_rest"), "subroot")
    joined = level.withColumn("_up", F.floor(F.col("pos") / FANOUT)).join(parents, ["tree", "_up"])
    return joined.withColumn("path", F.concat(step, "_rest")).drop("_up", "_rest", "left", "right")


def manifest(leaves: DataFrame, key: str, group: str, staging: Staging) -> DataFrame:
    """All rows and columns of ``leaves`` with ``subroot, root, path``.

    ``leaves`` has a ``leaf`` hash per row.  A group's leaves ascend by ``key``, rows
    with the same key by their hash, and groups ascend bytewise, null first, as do
    null keys.  ``path`` holds the siblings ``left`` and ``right`` of the row and of
    each node above it; :func:`fold` leads from a leaf along it to the root.  A group
    of one row has that row's leaf as its subroot.  An empty table has no rows.
    Columns of ``leaves`` with the names of the added ones are replaced.
    """
    leaves = leaves.drop("subroot", "root", "path")
    inner = leaves.select(F.struct(*leaves.columns).alias("row"), F.col(group).alias("_group"), F.col(key).alias("_key"), F.col("leaf").alias("hash"))
    inner = staging.save(inner)  # sorting reads its input twice, and the leaves are dear
    placed = assign_keys(inner, [F.col("_group").asc_nulls_first(), F.col("_key").asc_nulls_first(), "hash"], start=-1, name="at")
    groups = placed.groupBy("_group").agg(F.min("at").alias("first"), F.count("*").alias("width"))
    groups = staging.save(assign_keys(groups, ["first"], start=-1, name="tree").withColumnRenamed("_group", "_of"))
    trees, widest = groups.agg(F.count("*"), F.max("width")).first()
    known = F.broadcast(groups) if trees <= BROADCAST_GROUPS else groups
    nodes = placed.join(known, F.col("_group").eqNullSafe(F.col("_of"))).select(
        "row", "tree", (F.col("at") - F.col("first")).alias("pos"), "width", "hash"
    )

    def climb(nodes: DataFrame, widest: int, least: int) -> tuple[list[DataFrame], DataFrame]:
        levels = []
        while widest > 1 or len(levels) < least:
            levels.append(staging.save(_with_siblings(nodes)))
            nodes, widest = _parents(levels[-1]), -(-widest // FANOUT)
        return levels, nodes

    levels, subroots = climb(nodes, widest or 0, 1)
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("pos"), F.lit(trees).alias("width"), "hash")
    upper, top = climb(tops, trees, 1)
    root = top.first()
    above = top.select("tree", "pos", F.array().cast(_STEPS).alias("path"), F.lit("").alias("subroot"))
    for level in reversed(upper):
        above = _below(level, above)
    above = staging.save(above.select(F.col("pos").alias("tree"), F.lit(0).cast("long").alias("pos"), "path", F.col("hash").alias("subroot")))
    for level in reversed(levels):
        above = _below(level, above)
    return above.select("row.*", "subroot", F.lit(root["hash"] if root else None).cast("string").alias("root"), "path")
