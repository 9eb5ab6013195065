"""Ready-made corpus jobs over a folder of tables, each ``job(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.html_text import extract_main_text
from tablesync.llm.jaccard_join import jaccard_groups
from tablesync.llm.language import identify, train
from tablesync.llm.manifest import fold, leaf_hash, manifest, proof_hash
from tablesync.llm.mixing import mix_sources
from tablesync.llm.near_copies import near_copies
from tablesync.llm.packing import cut_documents, pack
from tablesync.llm.personal_data import KINDS, mark_personal_data
from tablesync.llm.quality import judge, learn_rules, text_statistics, training_rows
from tablesync.llm.resampling import resample
from tablesync.llm.staging import Staging
from tablesync.llm.text import lower_ascii
from tablesync.llm.token_files import read_token_files, write_token_files
from tablesync.llm.vantage import nearest_by_product
from tablesync.llm.warc import read_warc, write_warc
from tablesync.sources.snapshot import read_table


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of 3-word shingles overlap by 90 % or more, in groups."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), words=3, percent=90)


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Simple-8b token files and check what the files hold."""
    docs = read_table(spark, data_dir, "documents")
    index = write_token_files(docs, _tokenizer("word_bpe_49k.json"), 2, Staging(spark, "token-files"))
    return read_token_files(index, checksum_only=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of 150 % of the corpus, weighted 3, 1, 2 by source, takes each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), Staging(spark, "mix"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    pieces = cut_documents(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), 0, 2048)
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(narrow, 2048, Staging(spark, "pack"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = train(docs.where(~held_out), F.col("lang"))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files and list what the files hold."""
    files = write_warc(read_table(spark, data_dir, "pages"), Staging(spark, "warc"))
    return read_warc(files, payloads=False)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    rows = read_table(spark, data_dir, "embeddings")
    return nearest_by_product(rows, rows.where("vec_id % 20 = 0"), count=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    measured = Staging(spark, "quality").save(docs.select("doc_id", text_statistics(F.col("text")).alias("stats")))
    return judge(measured, learn_rules(training_rows(measured, read_table(spark, data_dir, "labels"))))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers."""
    found = mark_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")).drop("html")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents, checked against texts of which a third were lower-cased since."""
    docs = read_table(spark, data_dir, "documents")
    known = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = lower_ascii(F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(
        "doc_id", "lang", leaf_hash([*known, F.col("text")]).alias("leaf"), F.when(changed, leaf_hash([*known, lowered])).alias("now")
    )
    proven = manifest(leaves, "doc_id", "lang", Staging(spark, "manifest"))
    folded = fold(F.coalesce("now", "leaf"), F.col("path"))
    found = proven.select("doc_id", "leaf", "subroot", "root", proof_hash(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose sets of 4-word shingles overlap by 80 % or more, and which of them stays."""
    return near_copies(read_table(spark, data_dir, "documents"), words=4, percent=80)


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they resemble the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), Staging(spark, "resample"))
