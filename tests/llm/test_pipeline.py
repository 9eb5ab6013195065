import corpus_pipeline
from corpus_pipeline import STAGES
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def applied(spark, docs, upto):
    for _, stage in STAGES[:upto]:
        docs = stage(spark, docs, "")
    return docs


def english(i):
    """Some plain sentences; the address and the number are made up for the test."""
    names = ["river", "garden", "window", "letter", "market", "winter", "bridge", "morning"]
    return " ".join(f"the {names[(i + k * k) % 8]} and the {names[(i * k) % 8]} number{i * k} of this town" for k in range(1, 9))


def rows():
    plain = [(i, english(i), "en", "ab"[i % 2], 1) for i in range(40)]
    copies = [(100 + i, english(i), "en", None, None) for i in range(10)]
    odd = [(200, None, None, None, None), (201, "", "en", "a", 0), (202, "12 34", None, "b", 5), (None, english(77), None, "a", 1)]
    odd += [(203, english(50) + " write to ann@example.org", "en", "a", 7)] * 2 + [(204, english(51) + " long" * 30_000, "en", "b", 7)]
    return plain + copies + odd


def test_stages_keep_columns_and_take_effect(spark):
    clashing = ["score", "lang_pred", "ambiguous", "size", "source_size", "target", "copies", "spans", "base_spans", "redacted", "_copy"]
    docs = spark.createDataFrame(rows(), SCHEMA).withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in clashing})
    kept = applied(spark, docs, 3)
    assert kept.columns == docs.columns
    got = {r["doc_id"]: r for r in kept.collect()}
    assert set(got) == {*range(40), None, 203, 204} and kept.count() == 43
    assert all(r[c] == f"{c}{i}" for i, r in got.items() if i is not None for c in clashing)
    assert got[203]["text"].endswith("write to [email]") and got[203]["n_chars"] == len(got[203]["text"])
    mixed = STAGES[3][1](spark, kept, "")
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.select("doc_id").collect()} <= set(got)
    packed = STAGES[4][1](spark, mixed, "")
    assert packed.where("piece = 0").count() == mixed.count()


def test_an_empty_table_runs_through(spark):
    assert applied(spark, spark.createDataFrame([], SCHEMA), 5).count() == 0


def test_run_writes_and_rereads_every_stage(spark, data_root):
    out = corpus_pipeline.run(spark, str(data_root / "sf0.001"))
    assert out.count() > 100 and out.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
