"""Source snapshots: stacked full extracts, one per load number.

A snapshot table holds several complete extracts of a source system, told
apart by a load-number column.  Reads check the stored schema against the
declared one, so a missing or mistyped column fails before any data is read,
and filters on the load number reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("load_no", IntegerType()),
        StructField("sk", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("extracted_at", TimestampNTZType()),
    ]
)
LOAD_COLUMNS = ["sk", "first_name", "last_name", "email"]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def read_checked(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema; fail on missing or mistyped columns."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{path} does not match its declared schema: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def latest_load(snapshots: DataFrame, load_col: str = "load_no") -> int:
    """Highest load number in a snapshot table (reads one column)."""
    top = snapshots.agg(F.max(load_col)).first()[0]
    if top is None:
        raise ValueError("the snapshot table is empty")
    return int(top)


def load_rows(snapshots: DataFrame, load_no: int, load_col: str = "load_no") -> DataFrame:
    """Rows of one extract; the filter is pushed down to the scan."""
    return snapshots.where(F.col(load_col) == F.lit(load_no))


def read_snapshot(
    spark: SparkSession,
    path: str,
    schema: StructType = SNAPSHOT_SCHEMA,
    columns: Sequence[str] = LOAD_COLUMNS,
    load_no: int | None = None,
) -> DataFrame:
    """Rows of one extract (the latest by default) projected to ``columns``, values as stored."""
    snaps = read_checked(spark, path, schema)
    which = latest_load(snaps) if load_no is None else load_no
    return load_rows(snaps, which).select(*columns)
