"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.staging import Staging


def _hang_larger(edges: DataFrame, staging: Staging) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = staging.save(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _hang_smaller(edges: DataFrame, staging: Staging) -> DataFrame:
    """Hang every smaller neighbour of a node, and the node, on the smallest of them."""
    least = staging.save(edges.groupBy("u").agg(F.min("v").alias("m")))
    moved = edges.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node that hangs on another hangs on one only and carries none itself."""
    ends = F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("v").alias("node"), F.lit(0).alias("hangs")))
    roles = edges.select(F.inline(ends)).groupBy("node").agg(F.max("hangs").alias("hangs"), F.count("*").alias("n"))
    return roles.where("hangs = 1 and n > 1").isEmpty()


def components(edges: DataFrame, staging: Staging) -> DataFrame:
    """Label nodes with the smallest node they can reach.

    ``edges`` has two integer columns ``u`` and ``v``; direction, repeats and
    self-loops do not matter.  Returns ``node, component`` for every node that is
    not itself the smallest of its component.  The two steps alternate until every
    node hangs on the smallest of its component, which takes about log(n) rounds even
    on long chains and none if the edges come that way.  The smallest neighbours are
    written before they are joined to the edges again, so that Spark can split the
    rows of a node with very many neighbours.
    """
    now = staging.save(
        edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    )
    while not _settled(now):
        larger = staging.save(_hang_larger(now, staging))
        now = staging.save(_hang_smaller(larger, staging))
    return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
