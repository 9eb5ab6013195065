"""Change tests: decide whether a matched source/target pair really changed.

Each test takes two equally long lists of columns (source side, target side)
and returns a boolean Column that is never null.  Passing ``None`` for one side
compares against an all-null row, which is how unmatched rows get their
``changed`` flag in a change set.

* ``null_safe``  -- changed when any pair differs, with null equal only to null.
* ``not_equal``  -- changed only when some pair is non-null on both sides and
  differs; changes to or from null go unnoticed.
* ``concat``     -- changed when the undelimited concatenations differ, null
  read as ''; shifted boundaries and null versus '' go unnoticed.
* ``checksum``   -- changed when 64-bit row hashes differ.  The hash covers each
  value and its null flag, so ('a', null) and (null, 'a') hash differently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANGE_TESTS = ("null_safe", "not_equal", "concat", "checksum")


def _pairs(source: Sequence[Column] | None, target: Sequence[Column] | None) -> tuple[list[Column], list[Column]]:
    if source is None and target is None:
        raise ValueError("at least one side of a comparison must be given")
    width = len(source) if source is not None else len(target)
    null = F.lit(None).cast("string")
    s = list(source) if source is not None else [null] * width
    t = list(target) if target is not None else [null] * width
    if len(s) != len(t):
        raise ValueError("both sides of a comparison need the same number of columns")
    return s, t


def row_hash64(cols: Sequence[Column]) -> Column:
    """64-bit hash of a row that also covers which values are null."""
    flags = [c.isNull() for c in cols]
    return F.xxhash64(*flags, *cols)


def changed_null_safe(source, target) -> Column:
    s, t = _pairs(source, target)
    same = reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in zip(s, t)])
    return ~same


def changed_not_equal(source, target) -> Column:
    s, t = _pairs(source, target)
    differs = reduce(lambda a, b: a | b, [x != y for x, y in zip(s, t)])
    return F.coalesce(differs, F.lit(False))


def changed_concat(source, target) -> Column:
    s, t = _pairs(source, target)
    return F.concat_ws("", *s) != F.concat_ws("", *t)


def changed_checksum(source, target) -> Column:
    s, t = _pairs(source, target)
    return row_hash64(s) != row_hash64(t)


_TESTS: dict[str, Callable[..., Column]] = {
    "null_safe": changed_null_safe,
    "not_equal": changed_not_equal,
    "concat": changed_concat,
    "checksum": changed_checksum,
}


def change_test(name: str) -> Callable[..., Column]:
    """Look up a change test by name."""
    try:
        return _TESTS[name]
    except KeyError:
        raise ValueError(f"unknown change test {name!r}; expected one of {CHANGE_TESTS}") from None


def fold_case_rtrim(col: Column) -> Column:
    """Comparison form under a case-insensitive, trailing-space-insensitive collation."""
    return F.lower(F.rtrim(col))
