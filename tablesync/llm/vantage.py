"""Nearest neighbours by inner product with vantage-point trees.

One more component gives all vectors the same length, so that the largest inner
product with a query is the smallest distance to it and the triangle inequality
holds.  The vectors are dealt into shards; each shard has a tree whose nodes keep
a vantage point and the median distance of the rest to it.  A search skips a side
of a node when the triangle inequality rules it out; a factor above one rules out
more, which is faster and can miss neighbours, and a factor of one is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 50_000
"""Vectors of one shard at most, on average."""

SHARD_LEAST = 2_000
"""Vectors below which another shard is not worth its copy of the queries."""

LEAF = 512
"""Vectors up to which a tree node is searched as a whole."""

QUERY_BLOCK = 2_000
"""Queries that a task answers at a time."""

_CLOSE = 1e-7
"""How far rounding may move a distance between vectors of length one or less."""


class VantageTree:
    """A tree over the rows of ``points``."""

    def __init__(self, points: np.ndarray, leaf: int, seed: int = 0):
        self.points, self.leaf = points, leaf
        rng = np.random.default_rng(seed)
        self.nodes: list[tuple] = []  # (vantage, radius, inner, outer), or (None, rows)
        self.root = self._build(np.arange(len(points)), rng)

    def _build(self, rows: np.ndarray, rng: np.random.Generator) -> int:
        at = len(self.nodes)
        self.nodes.append(None)
        if len(rows) <= self.leaf:
            self.nodes[at] = (None, rows)
            return at
        vantage = rows[rng.integers(len(rows))]
        away = np.linalg.norm(self.points[rows] - self.points[vantage], axis=1)
        order = np.argsort(away, kind="stable")  # halves by rank, so that equal points split too
        half = len(rows) // 2
        low, high = float(away[order[half - 1]]), float(away[order[half]])
        self.nodes[at] = (vantage, low, high, self._build(rows[order[:half]], rng), self._build(rows[order[half:]], rng))
        return at

    def search(self, queries: np.ndarray, count: int, factor: float, offer) -> None:
        """Call ``offer(queries, rows)`` with what may be near; it returns each query's distance to beat."""
        reach = np.full(len(queries), np.inf)

        def visit(at: int, who: np.ndarray, least: np.ndarray) -> None:
            ok = least * factor <= reach[who] + _CLOSE
            who, least = who[ok], least[ok]
            if not len(who):
                return
            node = self.nodes[at]
            if node[0] is None:
                reach[who] = offer(who, node[1])
                return
            vantage, low, high, inner, outer = node
            away = np.linalg.norm(queries[who] - self.points[vantage], axis=1)
            to_inner, to_outer = np.maximum(least, away - low), np.maximum(least, high - away)
            near = away <= (low + high) / 2
            for pick, child, bound in (
                (near, inner, to_inner), (~near, outer, to_outer), (near, outer, to_outer), (~near, inner, to_inner)
            ):
                visit(child, who[pick], bound[pick])

        visit(self.root, np.arange(len(queries)), np.zeros(len(queries)))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Length of each row, without overflow."""
    most = np.abs(vectors).max(axis=1)
    return most * np.linalg.norm(vectors / most[:, None], axis=1)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner product of each query with each of its own ``vectors``, summed in one fixed order."""
    out = np.zeros(vectors.shape[:2])
    for d in range(queries.shape[1]):
        out += queries[:, d, None] * vectors[:, :, d]
    return out


class Shard:
    """Vectors without a zero row, ready to be searched."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int):
        self.ids, self.vectors = ids, vectors
        lengths = _lengths(vectors)
        self.unit = np.exp2(np.ceil(np.log2(lengths)))  # exact to divide by
        self.level = vectors / self.unit[:, None]
        self.longest = float(lengths.max())
        scaled = vectors / self.longest
        self.tree = VantageTree(np.column_stack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]), leaf)

    def nearest(self, names: np.ndarray, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of each query's best ``count`` rows other than itself; -inf fills up.

        The search ranks products rounded to twelve digits of the vector's length, so
        that equal vectors tie; what it finds gets its product anew.
        """
        asked = queries / _lengths(queries)[:, None]
        best_rows = np.full((len(queries), count), -1, dtype=np.int64)
        best_ids = np.full((len(queries), count), -1, dtype=np.int64)
        best = np.full((len(queries), count), -np.inf)

        def offer(who: np.ndarray, rows: np.ndarray) -> np.ndarray:
            found = np.round(asked[who] @ self.level[rows].T, 12) * self.unit[rows]
            found[names[who][:, None] == self.ids[rows][None, :]] = -np.inf
            better = (found >= best[who][:, -1:]) & (found > -np.inf)
            width = int(better.sum(axis=1).max())
            if width:
                some = better.any(axis=1)
                mine, found = who[some], np.where(better[some], found[some], -np.inf)
                top = np.argpartition(-found, min(width, len(rows) - 1), axis=1)[:, :width]
                values = np.concatenate([best[mine], np.take_along_axis(found, top, axis=1)], axis=1)
                places = np.concatenate([best_rows[mine], rows[top]], axis=1)
                ids = np.concatenate([best_ids[mine], self.ids[rows][top]], axis=1)
                order = np.lexsort((ids, -values), axis=1)[:, :count]
                best[mine] = np.take_along_axis(values, order, axis=1)
                best_rows[mine] = np.take_along_axis(places, order, axis=1)
                best_ids[mine] = np.take_along_axis(ids, order, axis=1)
            return np.sqrt(np.maximum(0, 2 - 2 * best[who][:, -1] / self.longest))

        self.tree.search(np.column_stack([asked, np.zeros(len(asked))]), count, factor, offer)
        return best_ids, np.where(np.isneginf(best), -np.inf, products(queries, self.vectors[best_rows]))


def _search(count: int, factor: float, leaf: int):
    """Answers from rows ``shard, size, asks, vec_id, v`` in order: a shard's vectors, then its queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, rows, shard = None, [], None
        for batch in batches:
            spot = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)], axis=1)
            cuts = [0, *(np.flatnonzero((spot[1:] != spot[:-1]).any(axis=1)) + 1).tolist(), len(spot)]
            for first, last in zip(cuts[:-1], cuts[1:]):
                if first == last:
                    continue
                group, asks = tuple(spot[first, :2].tolist()), bool(spot[first, 2])
                if group != now:
                    now, rows, shard = group, [], None
                part = batch.slice(first, last - first)
                ids, v = part.column(3).to_numpy(), part.column(4).flatten().to_numpy().reshape(last - first, -1)
                if not asks:
                    rows.append((ids, v))
                elif rows or shard:
                    if shard is None:
                        shard, rows = Shard(*(np.concatenate(side) for side in zip(*rows)), leaf), []
                    for at in range(0, len(ids), QUERY_BLOCK):
                        names = ids[at : at + QUERY_BLOCK]
                        found, score = shard.nearest(names, v[at : at + QUERY_BLOCK], count, factor)
                        kept = score.ravel() > -np.inf
                        out = [np.repeat(names, count)[kept], found.ravel()[kept], score.ravel()[kept]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in out], names=["query_id", "vec_id", "score"])

    return run


def nearest_by_product(
    rows: DataFrame, queries: DataFrame, count: int = 20, factor: float = 1.0, leaf: int = LEAF
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` rows with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``.  A row is no neighbour of the
    query with its own vec_id.  Products are in double precision; ties go to the
    smaller vec_id.  Vectors that are null, zero, or hold null or non-finite
    components take no part, nor do null ids; repeated ids count once (the least
    vector).  Vectors of another length than a query are never near it.

    Every vector goes to one shard, whose task builds its tree once and then passes
    the queries through it block by block.
    """

    def usable(df: DataFrame) -> DataFrame:
        v = F.col("embedding").cast("array<double>")
        fine = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))
        df = df.where(F.col("vec_id").isNotNull() & fine & F.exists("v", lambda x: x != 0))
        return df.groupBy("vec_id").agg(F.min("v").alias("v")).withColumn("size", F.size("v"))

    rows, queries = usable(rows), usable(queries)
    held, tasks = rows.count(), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, -(-held // SHARD_VECTORS), min(tasks, held // SHARD_LEAST))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    base = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), "size", F.lit(False).alias("asks"), "vec_id", "v")
    asked = queries.select(every.alias("shard"), "size", F.lit(True).alias("asks"), "vec_id", "v")
    dealt = base.unionByName(asked).repartition(shards, "shard").sortWithinPartitions("shard", "size", "asks")
    found = dealt.mapInArrow(_search(count, factor, leaf), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
