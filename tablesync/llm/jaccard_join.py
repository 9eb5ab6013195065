"""Exact Jaccard self-join of texts on their word shingles.

Two steps keep the join exact without comparing everything:

1. *Who could be linked.*  The hash space is cut into more ranges than two
   linked sets can have differing shingles, so they agree on several whole
   ranges.  Every set emits one key per range and stays a candidate if other
   sets hold enough of its keys; a passage found in many documents is seldom
   enough.  Each candidate then gives up its most frequent keys, as many as a
   linked partner can spare, so that such passages do not chain candidates either.
   Those that still share a key, directly or through others, form a group.
   Each key is aggregated to one hub, so no pairs are listed.
2. *Who is.*  Each candidate group (or, for a very large one, each pair of
   blocks of similar size classes) is searched with an inverted index by
   T-occurrence: to be linked, a document must occur in at least T of the
   query's lists.  DivideSkip merges the short lists and looks up the few
   survivors in the long lists by binary search.

Equal sets are collapsed first, so exact copies cost one row each.

How many ranges long sets surely share follows from hashes being random, so a
link can be missed with a chance of 2**-64, like that of two shingles with one hash.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesync.llm.components import components
from tablesync.llm.row_filter import possible_rows
from tablesync.llm.shingles import mix, shingle_sets
from tablesync.llm.staging import Staging

SIZE_STEP = 1.5
"""Ratio between the set sizes at which the number of ranges changes."""

UNIT_SHINGLES = 3_000_000
"""Shingles that one search task holds at most, apart from a single longer document."""


def _size_steps() -> list[int]:
    steps = [1]
    while steps[-1] < 1 << 40:
        steps.append(max(steps[-1] + 1, int(steps[-1] * SIZE_STEP)))
    return steps


_STEPS = _size_steps()


@lru_cache(1 << 14)
def _likely_common(n: int, ranges: int, percent: int) -> int:
    """Filled ranges that a set of ``n`` shingles has in common with any linked one, but for a chance of 2**-64.

    Hashes fall into ranges at random.  A range is common if it gets shared shingles
    and none of the others.  The union has ``n`` to ``n * 100 / percent`` shingles, and the
    expected share of common ranges is least at one of these ends.  Ranges compete for
    shingles, so Chernoff's bound for independent draws holds for them too.
    """
    miss, union = 1 - 1 / ranges, np.array([n, n * 100 / percent])
    share = float(np.min(miss ** (union * (100 - percent) / 100) - miss**union))
    part = np.arange(1, int(share * ranges)) / ranges
    doubt = ranges * (part * np.log(part / share) + (1 - part) * np.log((1 - part) / (1 - share)))
    return int((doubt >= 64 * math.log(2)).sum())


def range_keys(hashes: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Keys of all filled hash ranges, for every size step a linked partner may use.

    A pair uses the step of its larger set.  Sets of at most ``top`` shingles with
    a similarity of ``percent`` or more differ in at most ``apart`` of them, so of
    ``apart + 1 + spare`` ranges more than ``spare`` agree.  Some of those may be
    empty, so before the keys comes the number of them that a linked partner surely
    has too.  A set with more than ``spare`` empty ranges also has keys for those,
    unless it is long enough to have filled ones in common with every partner.
    """
    n = len(hashes)
    if not n:
        return
    first = int(np.searchsorted(_STEPS, n))
    last = int(np.searchsorted(_STEPS, n * 100 // percent))
    for step in range(first, last + 1):
        top = _STEPS[step]
        apart = (100 - percent) * 2 * top // (100 + percent)
        if not apart:
            continue
        spare = 1 + apart * 15 // 100
        ranges = apart + 1 + spare
        slot = ((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]]))
        salt = mix(np.array([step + 1], dtype=np.uint64))
        keys = mix(np.add.reduceat(mix(hashes ^ salt), starts) + slot[starts])
        gaps = ranges - len(starts)
        likely = _likely_common(n, ranges, percent)
        if gaps > spare and not likely:
            empty = np.setdiff1d(np.arange(ranges, dtype=np.uint64), slot[starts])
            keys = np.concatenate([keys, mix(mix(empty) ^ salt)])
        yield max(1, spare + 1 - gaps, likely), keys.view(np.int64)


def _print(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _marks(words: int):
    """Each text's number of shingles and a digest of their set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _print(s)) for s in shingle_sets(batch.column(1), words)]
            sizes, prints = zip(*found) if found else ((), ())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "print"])

    return run


def _keys(words: int, percent: int):
    """The range keys of each text's set, one row per size step; a set that comes again in a task is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            prints, needs, keys = [], [], []
            for shingles in shingle_sets(batch.column(0), words):
                mark = _print(shingles)
                if mark not in seen:
                    seen.add(mark)
                    for need, found in range_keys(shingles, percent):
                        prints.append(mark)
                        needs.append(need)
                        keys.append(found)
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            flat = np.concatenate([np.zeros(0, dtype=np.int64), *keys])
            columns = [
                pa.array(prints, pa.binary()),
                pa.array(needs, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["print", "need", "keys"])

    return run


def _candidates(keyed: DataFrame, staging: Staging) -> DataFrame:
    """Candidate groups from rows of ``node, need, key``: ``node, component`` as ``components`` gives them.

    Sets with too few keys that others hold cannot be linked and leave first.
    Steps of a set that need equally many keys are counted together, which
    keeps more, never less.  Rows may repeat.

    Of the keys that two linked sets share, the rarest has at least ``need - 1`` others
    after it in either set.  So each set can drop its ``need - 1`` most frequent keys,
    and the two still meet.
    """
    holders = Window.partitionBy("key")
    common = keyed.select(
        "*",
        F.min("node").over(holders).alias("low"),
        F.max("node").over(holders).alias("high"),
        F.count("*").over(holders).alias("times"),
    ).where("low <> high")
    ranked = common.groupBy("node", "need").agg(F.sort_array(F.collect_set(F.struct("times", "key"))).alias("keys"))
    rarest = F.slice("keys", 1, F.size("keys") - F.col("need") + 1)["key"]
    held = staging.save(ranked.where(F.size("keys") >= F.col("need")).select("node", F.explode(rarest).alias("key")))
    hubs = held.groupBy("key").agg(F.min("node").alias("v"))
    return components(held.join(hubs, "key").select(F.col("node").alias("u"), "v"), staging)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number per set: sets get one number if links of ``percent`` or more connect them.

    T-occurrence search with DivideSkip over an inverted index of all sets.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    n = len(order)
    group = np.arange(n)
    if n > 1 and sizes[-1]:
        _, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
        docs = np.repeat(np.arange(n), sizes)
        ends = np.cumsum(sizes)
        lengths = np.bincount(tokens)
        starts = np.cumsum(lengths) - lengths
        postings = np.sort(tokens * n + docs)  # each list in order, one after another
        members = {}
        shared = np.add.reduceat(np.append(lengths[tokens] > 1, False), ends - sizes)
        need = -(-sizes * percent // 100)
        for x in np.flatnonzero((shared >= need) & (sizes > 0)):
            own = tokens[ends[x] - sizes[x] : ends[x]]
            own = own[lengths[own] > 1]
            own = own[np.argsort(lengths[own], kind="stable")]
            least = int(need[x])
            skip = min(least - 1, int(least / (0.01 * math.log2(lengths[own[-1]]) + 1)))
            short, long = own[: len(own) - skip], own[len(own) - skip :]
            spans = lengths[short]
            at = np.repeat(starts[short] - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            found, times = np.unique(postings[at] % n, return_counts=True)
            fits = (found < x) & (times >= least - skip) & (sizes[found] * 100 >= sizes[x] * percent)
            found, times = found[fits], times[fits]
            for every in (False, True):  # first the best candidate of each group, then those of groups not joined
                apart = group[found] != group[x]
                found, times = found[apart], times[apart]
                if not len(found):
                    break
                if every:
                    pick = np.arange(len(found))
                else:
                    best = np.argsort(-times, kind="stable")
                    pick = best[np.unique(group[found][best], return_index=True)[1]]
                for lot in np.array_split(pick, 1 + len(pick) * len(long) // 2_000_000):
                    wanted = long[:, None] * n + found[lot][None, :]
                    spot = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
                    both = times[lot] + (postings[spot] == wanted).sum(axis=0)
                    for y in found[lot][both * 100 >= percent * (sizes[x] + sizes[found[lot]] - both)]:
                        a, b = group[x], group[y]
                        if a != b:
                            if len(members.get(a, ())) < len(members.get(b, ())):
                                a, b = b, a
                            moved = members.pop(b, [b])
                            members.setdefault(a, [a]).extend(moved)
                            group[moved] = a
                if not every:
                    keep = np.ones(len(found), dtype=bool)
                    keep[pick] = False
                    found, times = found[keep], times[keep]
    out = np.empty(n, dtype=np.int64)
    out[order] = group
    return out


def _search(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        sets = list(shingle_sets(pa.array(rows["text"], pa.string()), words))
        found = pd.DataFrame({"u": rows["doc_id"], "group": linked(sets, percent)})
        found["v"] = found.groupby("group")["u"].transform("min")
        return found.loc[found["u"] != found["v"], ["u", "v"]].drop_duplicates()

    return run


def _units(groups: DataFrame, sets: DataFrame, percent: int, staging: Staging) -> DataFrame:
    """The search tasks each candidate takes part in: ``doc_id, unit``, from sets of ``node, doc_id, n_shingles``.

    Small groups share tasks.  A group beyond ``UNIT_SHINGLES`` is cut into size
    classes, linked sets being in the same or the next one, and a class beyond it
    into blocks that meet in pairs.
    """
    ratio = math.log(100 / percent) + 1e-9
    hubs = groups.select(F.col("component").alias("node"), "component").distinct()
    rows = staging.save(
        groups.unionByName(hubs)
        .join(sets, "node")
        .withColumn("level", F.floor(F.log(F.col("n_shingles")) / ratio))
    )
    cells = rows.groupBy("component", "level").agg(F.sum("n_shingles").alias("held"))
    totals = cells.groupBy("component").agg(F.sum("held").alias("total"))
    buckets = max(
        int(staging.spark.conf.get("spark.sql.shuffle.partitions")),
        (rows.agg(F.sum("n_shingles")).first()[0] or 0) // UNIT_SHINGLES,
    )
    small = rows.join(totals.where(F.col("total") <= UNIT_SHINGLES), "component").select(
        "doc_id", F.concat_ws(":", F.lit("s"), F.pmod(F.xxhash64("component"), F.lit(buckets))).alias("unit")
    )
    blocks = F.ceil(F.col("held") * 2 / UNIT_SHINGLES)
    sized = cells.join(totals.where(F.col("total") > UNIT_SHINGLES), "component").withColumn("blocks", blocks)
    near = (
        sized.alias("a")
        .join(sized.alias("b"), "component")
        .where("abs(a.level - b.level) <= 1")
        .select("component", "a.level", F.col("a.blocks").alias("own"), F.col("b.level").alias("other"), "b.blocks")
    )
    mine = F.struct(F.col("level"), F.pmod(F.xxhash64("node"), F.col("own")).alias("block"))
    theirs = F.struct(F.col("other").alias("level"), F.col("b").alias("block"))
    large = (
        rows.join(near, ["component", "level"])
        .withColumn("b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("doc_id", F.concat_ws(":", "component", F.to_json(F.least(mine, theirs)), F.to_json(F.greatest(mine, theirs))).alias("unit"))
    )
    return small.unionByName(large)


def jaccard_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links of similar shingle sets.

    Two documents link when 100 times the shingles they share is at least
    ``percent`` times those either has.  Returns ``doc_id, n_shingles,
    component_id`` for every input row, where ``component_id`` is the smallest
    doc_id reachable by links.

    Rows are judged by their own text: repeated rows link like any copies.  A null
    text, or one without words, has no shingles and links with nothing.  A text
    shorter than ``words`` words is one shingle.  A row with a null doc_id counts
    its shingles and has no component.  Other columns are ignored.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "jaccard")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    marks = staging.save(texts.mapInArrow(_marks(words), "doc_id long, n_shingles long, print binary"))
    filled = marks.where("n_shingles > 0 and doc_id is not null")
    firsts = staging.save(filled.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles")))
    # every text gives its keys where it is read: to bring each set's first text together would move them all
    keyed = texts.where("doc_id is not null").select("text").mapInArrow(_keys(words, percent), "print binary, need int, keys array<long>")
    node = F.xxhash64("print").alias("node")  # sets that share a number are only searched together
    groups = _candidates(keyed.select(node, "need", F.explode("keys").alias("key")), staging)
    units = staging.save(_units(groups, firsts.select(node, "doc_id", "n_shingles"), percent, staging).distinct())
    links = possible_rows(texts, "doc_id", units).join(units, "doc_id")
    found = components(links.groupBy("unit").applyInPandas(_search(words, percent), "u long, v long"), staging)
    classes = firsts.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "print", F.coalesce("component", "doc_id").alias("first")
    )
    return marks.join(classes, "print", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("first"))).otherwise(F.col("doc_id")).alias("component_id"),
    )
