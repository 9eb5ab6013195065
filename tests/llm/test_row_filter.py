from pyspark.sql import functions as F

from tablesync.llm.row_filter import other_rows, possible_rows


def test_rows_with_listed_ids_pass_and_no_row_is_lost(spark):
    rows = spark.range(-5_000, 5_000).select(F.col("id").alias("doc_id"), F.lit("clash").alias("_bits"))
    rows = rows.unionByName(spark.sql("select cast(null as long) doc_id, 'x' _bits"))
    ids = spark.range(-4_000, 9_000, 50).select(F.col("id").alias("doc_id"))
    near = [r["doc_id"] for r in possible_rows(rows, "doc_id", ids).collect()]
    rest = [r["doc_id"] for r in other_rows(rows, "doc_id", ids).collect()]
    assert set(range(-4_000, 5_000, 50)) <= set(near) and len(near) < 1_500 and None in rest
    assert sorted(near + [i for i in rest if i is not None]) == list(range(-5_000, 5_000))


def test_no_ids_and_a_full_bitmap(spark, monkeypatch):
    ids = spark.range(100).withColumnRenamed("id", "doc_id")
    assert possible_rows(ids, "doc_id", ids.limit(0)).count() == 0 and other_rows(ids, "doc_id", ids.limit(0)).count() == 100
    monkeypatch.setattr("tablesync.llm.row_filter.MOST_BITS", 8)
    assert possible_rows(ids, "doc_id", ids).count() == 100
