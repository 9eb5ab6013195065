"""Stored row fingerprints.

A fingerprint is the lowercase hex MD5 of the UTF-8 text that joins one part per
column with '|'.  A part is 'N' for null, otherwise 'V', the value's length in
characters, ':' and the value itself (numbers in decimal).  Length prefixes
make the encoding unambiguous, so null differs from '' and ('ab', 'c') differs
from ('a', 'bc').  Example: (7, 'Ana', null, '') encodes as 'V1:7|V3:Ana|N|V0:'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(col: Column) -> Column:
    text = col.cast("string")
    return F.when(col.isNull(), F.lit("N")).otherwise(
        F.concat(F.lit("V"), F.length(text).cast("string"), F.lit(":"), text)
    )


def fingerprint(cols: Sequence[Column | str]) -> Column:
    """Fingerprint column over ``cols`` in the given order."""
    columns = [F.col(c) if isinstance(c, str) else c for c in cols]
    encoded = F.concat_ws("|", *[_part(c) for c in columns])
    return F.md5(encoded.cast("binary"))


def with_fingerprint(df: DataFrame, cols: Sequence[str], name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``cols`` as column ``name``."""
    return df.withColumn(name, fingerprint(cols))
