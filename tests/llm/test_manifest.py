import hashlib
import random

from pyspark.sql import functions as F

from tablesync.llm.manifest import fold, leaf_hash, manifest, proof_hash
from tablesync.llm.staging import Staging


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes):
    """Root of a list of hashes, and for each the siblings on the way up."""
    paths, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for i, p in enumerate(at):
            run = p - p % 8
            paths[i] += hashes[run:p] + hashes[p + 1 : run + 8]
        hashes = [digest(*hashes[i : i + 8]) for i in range(0, len(hashes), 8)]
        at = [p // 8 for p in at]
    return hashes[0], paths


def plain(rows):
    """``doc_id, leaf, subroot, root, proof`` of ``doc_id, lang, text`` rows, one group after another."""
    groups = {}
    for doc, lang, text in rows:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, lang, text)]
        groups.setdefault(lang, []).append((doc is not None, doc or 0, digest(*parts)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, above = tree([subroot for subroot, _ in trees])
    return sorted(
        (doc if known else None, leaf, subroot, root, digest(*path, *up))
        for g, (subroot, paths), up in zip(order, trees, above)
        for (known, doc, leaf), path in zip(sorted(groups[g]), paths)
    )


def test_hashes_and_proofs_equal_a_plain_tree(spark):
    rng = random.Random(1)
    rows = [(i * 3, rng.choice(["a"] * 9 + ["b", None]), f"text é {i}") for i in range(1500)]
    rows += [(5001 + i, f"lone {i}", None) for i in range(20)] + [(6000, "é", ""), (6001, "z", "🙂" * 50_000)]
    rows += [(7000, "a", "again"), (7000, "a", "again")]
    for case in (rows, rows[:9], rows[:1], [(1, "x", "t"), (2, None, "t")]):
        docs = spark.createDataFrame(case, "doc_id long, lang string, text string").withColumn("root", F.lit(0)).withColumn("pos", F.lit("extra"))
        leaves = docs.select("*", leaf_hash([F.col(c) for c in ("doc_id", "lang", "text")]).alias("leaf"))
        got = manifest(leaves, "doc_id", "lang", Staging(spark, "test")).withColumn("proof", proof_hash(F.col("path")))
        assert sorted(map(tuple, got.select("doc_id", "leaf", "subroot", "root", "proof").collect())) == plain(case)
        assert got.columns == ["doc_id", "lang", "text", "pos", "leaf", "subroot", "root", "path", "proof"]
        assert got.where(fold(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
        assert got.where(fold(F.sha2("leaf", 256), F.col("path")) == F.col("root")).isEmpty()  # another leaf is found out


def test_no_rows_and_null_keys(spark):
    docs = spark.createDataFrame([(None, None, None), (1, None, None)], "doc_id long, lang string, text string")
    leaves = docs.withColumn("leaf", leaf_hash([docs.doc_id, docs.lang, docs.text]))
    got = manifest(leaves, "doc_id", "lang", Staging(spark, "test")).collect()
    want = tree([digest("-", "-", "-"), digest("1:1", "-", "-")])[0]
    assert {r["root"] for r in got} == {want}
    assert manifest(leaves.limit(0), "doc_id", "lang", Staging(spark, "test")).count() == 0
