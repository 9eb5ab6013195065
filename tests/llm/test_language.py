from pyspark.sql import functions as F

from tablesync.llm.jobs import predicted_languages
from tablesync.llm.language import codewords, identify, train


def test_codewords_differ_in_many_bits():
    for n in (2, 3, 4, 5, 9, 30):
        code = codewords(n)
        apart = min(int((code[i] != code[j]).sum()) for i in range(n) for j in range(i))
        assert apart >= max(1, code.shape[1] // 4)


def test_held_out_accuracy(spark, data_root):
    got = predicted_languages(spark, str(data_root / "sf0.01"))
    docs = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet")).select("doc_id", "lang")
    rows = got.join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 150 and sum(r["lang"] == r["lang_pred"] for r in rows) > 0.97 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_and_few_labels(spark):
    docs = spark.createDataFrame([(None, "a"), ("12 ?", "a"), ("", "b"), ("abc abc", "a"), ("xyz", None)], "text string, score string")
    for labels in (F.col("score"), F.lit(None), F.lit("one")):
        got = identify(docs, train(docs, labels)).collect()
        assert [r["lang_pred"] for r in got[:3]] == ["und"] * 3 and all(r["score"] == 0 for r in got[:3])
    assert identify(docs.limit(0), train(docs, F.col("score"))).count() == 0


def test_a_text_gets_the_same_result_wherever_it_stands(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet")).select("text", "lang")
    short = spark.createDataFrame([(t, None) for t in ["e", "é", "", None, "ab", "the", "e" * 300_000, "e"]], "text string, lang string")
    model, texts = train(docs, F.col("lang")), docs.unionByName(short)
    ways = [texts.coalesce(1), texts.orderBy(F.desc("text")).coalesce(1), texts.repartition(40)]
    found = [{(r["text"], r["lang_pred"], r["score"], r["ambiguous"]) for r in identify(way, model).collect()} for way in ways]
    assert found[0] == found[1] == found[2] and len(found[0]) == texts.distinct().select("text").distinct().count()
