"""Mix the sources of a corpus to target weights by repeating or thinning documents.

Everything is DataFrame expressions.  Words are summed per source, a share of the
mix is dealt to the sources by weight, and a document is taken floor(rate) times
plus once more with the chance that is left, decided by a hash of the document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.llm.staging import Staging
from tablesync.operators.keys import assign_keys

WORD = r"[^ \t-\r]+"
BROADCAST_SOURCES = 100_000
"""Source tables of up to this many rows are sent to every task."""


def word_count(text: Column) -> Column:
    """Words of a text, parted by U+0020 and U+0009 to U+000D; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], percent: int, most: int, staging: Staging
) -> DataFrame:
    """``source, source_size, target`` for sized documents.

    The weights go to the sources in code-point order, null last, and repeat.  The
    targets share ``percent`` of all words by weight; none exceeds ``most`` times
    its source's size, and what a full source cannot take goes to the others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = assign_keys(sources, [F.col("source").asc_nulls_last()], name="rank")
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")
    )
    table = staging.save(ranked.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most))))
    goal = float(table.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    level, full = 0.0, -1
    while True:  # words per unit of weight; each turn finds more sources full, or ends
        capped = F.col("cap") <= F.lit(level) * F.col("weight")
        count, taken, rest = table.agg(
            F.count(F.when(capped, 1)), F.sum(F.when(capped, F.col("cap"))), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if count == full or not rest:
            break
        level, full = (goal - (taken or 0.0)) / rest, count
    return table.select("source", "source_size", F.least("cap", F.lit(level) * F.col("weight")).alias("target"))


def mix_sources(
    docs: DataFrame,
    staging: Staging,
    weights: Sequence[float] = (3, 1, 2),
    percent: int = 150,
    most: int = 2,
    seed: int = 0,
) -> DataFrame:
    """All rows and columns of ``docs`` with ``size, source_size, target, copies``.

    ``copies`` is how often the mix takes the row.  It depends on the row's doc_id,
    text and source and on ``seed`` alone, so reruns agree and exact repeats are
    taken alike.  Null or empty texts have size 0.  Columns of ``docs`` with the
    names of the added ones are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    sized = docs.withColumn("size", word_count(F.col("text")))
    sizes = staging.save(sized.select("source", "size").groupBy("source").agg(F.sum("size").alias("size")))
    table = staging.save(source_targets(sizes, weights, percent, most, staging)).withColumnRenamed("source", "_source")
    if table.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text", "source"), 11) / F.lit(float(1 << 53))
    copies = F.floor(rate) + F.when(chance < rate - F.floor(rate), 1).otherwise(0)
    return (
        sized.join(table, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("copies", copies.cast("long"))
        .drop("_source")
    )


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` says."""
    many = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")
    return mixed.select("*", many).drop("_copy")
