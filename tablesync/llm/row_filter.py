"""Tell rows that may have a listed id from those that surely have none, where they are read.

A join moves all rows of both sides once the ids are too many to send everywhere.
With long texts and few ids most of that is for nothing.  Here the ids are hashed to
a bitmap of bounded size, which every task can hold.  Some rows pass by chance, more
of them if the ids outgrow the bitmap, so an exact join has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_ID = 16
"""About one row in this many passes by chance."""

MOST_BITS = 1 << 26
"""Places of the largest bitmap, which takes 8 MB."""


def _bitmap(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, Column]:
    """The bitmap of ``ids`` in pieces, and the condition that joins a row of ``rows`` to a set bit."""
    size = min(MOST_BITS, BITS_PER_ID * ids.count() + 1)

    def place(of: DataFrame) -> Column:
        return F.when(of[column].isNotNull(), F.pmod(F.xxhash64(of[column].cast("long")), F.lit(size)))

    marks = ids.select(F.bitmap_bucket_number(place(ids)).alias("_piece"), F.bitmap_bit_position(place(ids)).alias("_bit")).distinct()
    pieces = marks.repartition("_piece").groupBy("_piece").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    bit = F.bitmap_bit_position(place(rows))
    byte = F.conv(F.hex(F.substring(pieces["_bits"], F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.bitmap_bucket_number(place(rows)) == pieces["_piece"]) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return F.broadcast(pieces), found


def possible_rows(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """All rows whose ``column`` is one in ``ids``, and a few others.

    ``ids`` has a column of the same name; it is read twice, so it should be a written table.
    """
    return rows.join(*_bitmap(rows, column, ids), "left_semi")


def other_rows(rows: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows that ``possible_rows`` leaves out, those without an id among them."""
    return rows.join(*_bitmap(rows, column, ids), "left_anti")
