"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a step and reading it back cuts its lineage, so a lost executor costs a
few file reads instead of a recomputation of everything before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesync.session import job_folder


class Staging:
    """One run's folder of intermediate Parquet tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = job_folder(spark, job)
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return the written table."""
        self._count += 1
        path = f"{self.folder}/{self._count:03d}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
