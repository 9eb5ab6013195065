"""Cleansing jobs over the raw address feed and the contact extracts.

Every job is one narrow projection of native expressions: no shuffle and no
Python worker, so cost grows linearly with the data and long values are
cleansed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.functions.cleanse import clean_column, compare_rules, register_sql, rule_problems_frame
from tablesync.functions.cleanse import clean_columns as cleanse_columns
from tablesync.plans.common import NAMES, latest_source
from tablesync.session import job_folder
from tablesync.sources.snapshot import read_table

ADDRESS_KEYS = ["addr_id", "updated_at"]


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contact_address")


def clean_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address line, city and country with the default rule: printable ASCII only."""
    cols = ["address_line", "city", "country"]
    return cleanse_columns(_addresses(spark, data_dir).select(*ADDRESS_KEYS, *cols), cols)


def clean_keep_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest extract's email keeping only visible ASCII (':graph:')."""
    _, src = latest_source(spark, data_dir)
    return src.select("sk", clean_column("email", ":graph:", "keep").alias("email"))


def clean_delete_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address lines without control characters (':cntrl:' deleted)."""
    return _addresses(spark, data_dir).select(
        *ADDRESS_KEYS, clean_column("address_line", ":cntrl:", "DELETE").alias("address_line")
    )


def clean_custom_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address lines without the literal characters '^', 'a', '-' and 'f'."""
    return _addresses(spark, data_dir).select(
        *ADDRESS_KEYS, clean_column("address_line", "^a-f", "DELETE").alias("address_line")
    )


def clean_custom_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact names keeping printable ASCII and accented Latin letters, without outer spaces."""
    _, src = latest_source(spark, data_dir)
    return cleanse_columns(src.select("sk", *NAMES), NAMES, " -~\u00c0-\u00ff", "KEEP STRIP", ranges=True)


def clean_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names as printable ASCII without outer spaces."""
    return _addresses(spark, data_dir).select(*ADDRESS_KEYS, clean_column("city", ":print:", "KEEP STRIP").alias("city"))


def clean_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country names as printable ASCII, stripped and upper-cased."""
    return _addresses(spark, data_dir).select(
        *ADDRESS_KEYS, clean_column("country", ":print:", "KEEP STRIP UPPER").alias("country")
    )


def clean_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address rows whose raw line contains 'Suite', raw beside cleansed."""
    rows = _addresses(spark, data_dir).where(F.instr(F.col("address_line"), "Suite") > 0)
    return cleanse_columns(rows.select(*ADDRESS_KEYS, "address_line"), ["address_line"], ":print:", "KEEP STRIP", suffix="_clean")


def clean_rules_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rule of the rule table that cannot run, with the reason."""
    return rule_problems_frame(read_table(spark, data_dir, "clean_rules"))


def clean_rule_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid rule applied to each city value, for side-by-side comparison.

    The rule table is configuration: it is validated, the rejected rules are
    written beside the job's output, and the valid ones are compiled into the
    plan as literal patterns.
    """
    rules_df = read_table(spark, data_dir, "clean_rules")
    rejected = rule_problems_frame(rules_df)
    rejected.write.parquet(f"{job_folder(spark, 'clean_rule_matrix')}/rejected_rules")
    rules = [(r["rule_id"], r["char_class"], r["action"]) for r in rules_df.orderBy("rule_id").collect()]
    return compare_rules(_addresses(spark, data_dir), "city", rules, keep=ADDRESS_KEYS)


def clean_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleanser as SQL function ``clean_string`` used over the latest extract."""
    register_sql(spark)
    _, src = latest_source(spark, data_dir)
    src.createOrReplaceTempView("contact_snapshot_latest")
    return spark.sql(
        """
        SELECT sk,
               clean_string(first_name) AS first_name,
               clean_string(last_name, action => 'keep strip') AS last_name,
               clean_string(email, ':graph:', 'keep lower') AS email
        FROM contact_snapshot_latest
        """
    )


def address_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each address known at the last load, cleansed.

    Versions stamped after the last successful load are ignored; of the rest,
    each addr_id keeps its newest (re-sent copies are identical).  The line
    and city keep printable ASCII without outer spaces, the country is also
    upper-cased.  The newest version is chosen by a max over (updated_at, row),
    which aggregates partially before the shuffle.
    """
    cutoff = (
        read_table(spark, data_dir, "load_runs")
        .where(F.col("outcome") == "succeeded")
        .agg(F.max("as_of"))
        .first()[0]
    )
    addresses = _addresses(spark, data_dir).where(F.col("updated_at") <= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    newest = addresses.groupBy("addr_id").agg(
        F.max(F.struct("updated_at", "sk", "address_line", "city", "country")).alias("v")
    )
    return newest.select(
        "addr_id",
        F.col("v.sk").alias("sk"),
        clean_column(F.col("v.address_line"), ":print:", "KEEP STRIP").alias("address_line"),
        clean_column(F.col("v.city"), ":print:", "KEEP STRIP").alias("city"),
        clean_column(F.col("v.country"), ":print:", "KEEP STRIP UPPER").alias("country"),
        F.col("v.updated_at").alias("updated_at"),
    )
