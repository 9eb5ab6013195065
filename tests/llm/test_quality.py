import random
import re

from pyspark.sql import functions as F

from tablesync.llm.jobs import quality_verdicts
from tablesync.llm.quality import FEATURES, learn_rules, passes, text_statistics


def by_hand(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^ \t-\r]", line):
            dup += line in seen
            seen.add(line)
    at = {}
    for i in range(len(words) - 4):
        at.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {i + k for spots in at.values() if len(spots) > 1 for i in spots for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered)


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(4)
    texts = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "🙂 é# <b>|\n🙂 é# <b>|\n\n\n", "x " * 30_000]
    texts += ["".join(rng.choice("ab ") + rng.choice(["c", " ", "\n", "\t"]) for _ in range(rng.randint(1, 150))) for _ in range(150)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = {r["i"]: tuple(r["s"])[:5] for r in df.select("i", text_statistics(F.col("text")).alias("s")).collect()}
    assert got == {i: by_hand(t) for i, t in enumerate(texts)}


def test_rules_find_planted_thresholds(spark):
    rng = random.Random(1)
    rows = [{f: rng.random() for f in FEATURES} for _ in range(6000)]
    for r in rows:
        r["bad"] = int(r["symbol_share"] > 0.8 or (r["mean_word"] < 0.3 and r["upper_share"] > 0.7))
    rules = learn_rules(rows)
    test = [{f: rng.random() for f in FEATURES} for _ in range(500)]
    df = spark.createDataFrame([tuple(r[f] for f in FEATURES) for r in test], list(FEATURES))
    got = [r[0] for r in df.select(passes(rules, {f: F.col(f) for f in FEATURES})).collect()]
    want = [not (r["symbol_share"] > 0.8 or (r["mean_word"] < 0.3 and r["upper_share"] > 0.7)) for r in test]
    assert sum(a == b for a, b in zip(got, want)) > 470
    assert learn_rules([]) == [] and learn_rules([r | {"bad": 1} for r in rows]) == []


def test_verdicts_agree_with_labels(spark, data_root):
    got = quality_verdicts(spark, str(data_root / "sf0.1"))
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet"))
    counts = {(r["quality"], r["kept"]): r["count"] for r in got.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    good = counts.get((1, True), 0) / max(1, counts.get((1, True), 0) + counts.get((1, False), 0))
    bad = counts.get((0, False), 0) / max(1, counts.get((0, True), 0) + counts.get((0, False), 0))
    assert good > 0.95 and bad > 0.6, counts
