"""From raw documents to packed training sequences.

The stages run in order; each works on all that the one before kept and, but for
the last, returns the columns of ``documents``, whatever they are called.  Nulls are
allowed in every column, an empty table stays empty, and repeated rows count as
copies of each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.jaccard_join import jaccard_groups
from tablesync.llm.language import UNKNOWN, identify, train
from tablesync.llm.mixing import mix_sources, repeat_rows
from tablesync.llm.packing import cut_documents, pack
from tablesync.llm.personal_data import mark_personal_data
from tablesync.llm.row_filter import other_rows, possible_rows
from tablesync.llm.staging import Staging
from tablesync.sources.snapshot import read_table


def _sealed(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns beside the whole row, so that no added column can replace one of the row."""
    return docs.select(F.struct(*docs.columns).alias("_row"), *needed)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters (null and empty ones too) and those torn between two languages."""
    found = identify(_sealed(docs, "text"), train(docs, F.col("lang")))
    return found.where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous")).select("_row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Documents are near copies if their sets of 5-word shingles overlap by 80 % or more.
    Of rows with the same doc_id and text one stays; rows without a doc_id all stay.
    """
    groups = jaccard_groups(docs, words=5, percent=80).where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(F.expr("doc_id = component_id")).alias("first"))
    ids = Staging(spark, "copies").save(ids)
    open_ = ids.where("n > 1 or not first")  # all other rows stay, so their texts need not move
    unsure = possible_rows(docs, "doc_id", open_).join(ids.where("first"), "doc_id", "left_semi")
    return other_rows(docs, "doc_id", open_).unionByName(unsure.dropDuplicates(["doc_id", "text"]).select(*docs.columns))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace addresses and numbers of persons by their kind; ``n_chars`` follows, null texts stay null."""
    text = F.col("redacted")
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return mark_personal_data(_sealed(docs, "text")).select(*[new.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents so that each source, null being one too, gets its share of the words.

    Documents without words are repeated or thinned like the rest of their source; a
    source without any words drops out.
    """
    return repeat_rows(mix_sources(_sealed(docs, "doc_id", "text", "source"), Staging(spark, "mix"))).select("_row.*")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 2048; a null text is only its end token."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = cut_documents(docs, tokenizer, end_id=0, capacity=2048)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048, Staging(spark, "pack"))


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing and rereading what each returns."""
    staging = Staging(spark, "pipeline")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staging.save(stage(spark, docs, data_dir))
    return docs
