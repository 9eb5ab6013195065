"""Consecutive surrogate keys that do not depend on how the data is split.

``row_number()`` over an unpartitioned window would push every row through one
task, and ``monotonically_increasing_id()`` leaves gaps that depend on the
partitioning.  Instead the rows are range-partitioned and sorted by the full
order (a global sort), each partition's row count is taken, and a prefix sum
of those counts gives every partition its first key.  The sorted data is
checkpointed to the session's checkpoint folder so the partition numbering is
fixed before it is counted, and it survives lost executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.session import checkpoint_root

_PART = "_ks_part"
_POS = "_ks_pos"


def assign_keys(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start: int = 0,
    name: str = "sk",
) -> DataFrame:
    """Number the rows ``start + 1, start + 2, ...`` in ``order_by`` order.

    ``order_by`` should be a total order over the rows (rows that tie on it
    must be interchangeable).  The result is globally sorted by the new key.
    """
    return assign_keys_counted(df, order_by, start, name)[0]


def assign_keys_counted(
    df: DataFrame,
    order_by: Sequence[Column | str],
    start: int = 0,
    name: str = "sk",
) -> tuple[DataFrame, int]:
    """:func:`assign_keys` that also returns how many keys it handed out."""
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = (
        df.orderBy(*order_by)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted(
        (row[_PART], row["n"])
        for row in ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    bases, running = [], start
    for part, n in counts:
        bases.append((part, running))
        running += n
    base = F.broadcast(spark.createDataFrame(bases, f"{_PART} int, _ks_base long"))
    offset = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    keyed = (
        ordered.join(base, _PART)
        .withColumn(name, F.col("_ks_base") + offset + F.lit(1))
        .drop(_PART, _POS, "_ks_base")
    )
    return keyed, running - start
