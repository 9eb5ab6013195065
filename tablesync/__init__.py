"""tablesync: keep tables in step with full source snapshots, on Spark.

The library compares a complete source extract with a target table, classifies
every row as inserted, updated, deleted or unchanged with a choice of change
tests, and applies the result as a type-1 merge (hard or soft deletes), a
natural-key sync with its own surrogate keys, or a type-2 history.  It also
cleanses text columns by character class, trimming and case.  Every operator is
a DataFrame plan, so Catalyst and the shuffle do the heavy lifting.
"""

from tablesync.functions.cleanse import clean_column, clean_columns, register_sql
from tablesync.functions.compare import change_test, row_hash64
from tablesync.functions.fingerprint import fingerprint, with_fingerprint
from tablesync.operators.keys import assign_keys
from tablesync.operators.load import LoadResult, merge_table, sync_table
from tablesync.operators.scd2 import END_OF_TIME, scd2_load
from tablesync.sources.store import VersionStore

__all__ = [
    "END_OF_TIME",
    "LoadResult",
    "VersionStore",
    "assign_keys",
    "change_test",
    "clean_column",
    "clean_columns",
    "fingerprint",
    "merge_table",
    "register_sql",
    "row_hash64",
    "scd2_load",
    "sync_table",
    "with_fingerprint",
]
