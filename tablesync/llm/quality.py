"""Quality rules learned from labelled documents and applied as Spark expressions.

Statistics of every text are native expressions.  From a labelled sample a
decision list is learned by sequential covering: one rule at a time, a
conjunction of thresholds is grown while it gains in telling bad documents from
good ones, pruned on documents that did not help to grow it, and kept only if it
is precise there.  The list becomes one ordered conditional expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[ \t-\r]+"
WINDOW = 5
TRAINING_DOCS = 20_000
"""Most labelled documents that rules are learned from, the first by a hash."""

PRECISION = 0.95
"""Share of bad documents among those a rule drops, on documents not used to grow it."""

FEATURES = ("mean_word", "symbol_share", "dup_line_share", "repeat_share", "upper_share", "mark_share", "n_words")


def _repeat_words(words: Column) -> Column:
    """Words inside any 5-word window that occurs twice or more in ``words``."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def spots(s: Column) -> Column:
            def same(j: Column, x: Column) -> Column:
                return F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))

            return F.sort_array(F.filter(F.transform(s, lambda x, j: F.when(same(j - 1, x) | same(j + 1, x), x["i"])), F.isnotnull))

        def total(at: Column) -> Column:
            step = F.transform(at, lambda x, j: F.least(F.coalesce(F.get(at, j + 1) - x, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(step, F.lit(0), lambda a, b: a + b)

        # one-element arrays name a value, so that it is computed once and not for every element
        return F.transform(F.transform(F.array(placed), spots), total)[0]

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    found = F.transform(F.array(windows), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, found[0]).otherwise(0).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; null has none of anything.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 5-word windows that occur twice or more),
    ``n_upper`` (upper-case letters) and ``n_marks`` (exclamation marks).  Windows
    are compared by a 64-bit hash.
    """
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
            F.regexp_count(text, F.lit("!")).cast("long").alias("n_marks"),
            F.size(lines).cast("long").alias("n_lines"),
        )

    words = F.filter(F.split(text, BLANK), lambda x: x != "")
    return F.transform(F.array(words), counts)[0]


def features(stats: str) -> dict[str, Column]:
    """The quantities rules are made of, from a statistics struct; shares of nothing are 0."""
    s = F.col(stats)

    def share(part: str, whole: str) -> Column:
        return F.when(s[whole] > 0, s[part] / s[whole]).otherwise(F.lit(0.0))

    return {
        "mean_word": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
        "mark_share": share("n_marks", "word_chars"),
        "n_words": s["n_words"].cast("double"),
    }


@dataclass(frozen=True)
class Term:
    """``feature >= value``, or ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def holds(self, row: dict) -> bool:
        return row[self.feature] >= self.value if self.above else row[self.feature] <= self.value


Rule = tuple[Term, ...]


def _covered(rule: Rule, rows: list[dict]) -> list[dict]:
    return [r for r in rows if all(t.holds(r) for t in rule)]


def _bad(rows: list[dict]) -> int:
    return sum(r["bad"] for r in rows)


def _grow(rows: list[dict]) -> Rule:
    """Add the term with the largest information gain until only bad rows are left or nothing gains."""
    rule: Rule = ()
    while _bad(rows) < len(rows) and len(rule) < 4:
        now, best = math.log2(_bad(rows) / len(rows)), (1e-9, None)
        for feature in FEATURES:
            ranked = sorted(rows, key=lambda r: r[feature])
            bad, count, total = 0, 0, _bad(rows)
            for i, row in enumerate(ranked[:-1]):
                bad, count, after = bad + row["bad"], count + 1, ranked[i + 1][feature]
                if row[feature] == after:
                    continue
                middle = (row[feature] + after) / 2
                for above, b, n in ((False, bad, count), (True, total - bad, len(ranked) - count)):
                    if b:
                        best = max(best, (b * (math.log2(b / n) - now), Term(feature, above, middle)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule += (best[1],)
        rows = _covered(rule[-1:], rows)
    return rule


def learn_rules(rows: Sequence[dict], precision: float = PRECISION) -> list[Rule]:
    """An ordered list of rules that pick rows with ``bad`` set, from their ``FEATURES``.

    Every third row only prunes.  Without both kinds of rows there are no rules.
    """
    grow = [r for i, r in enumerate(rows) if i % 3]
    prune = [r for i, r in enumerate(rows) if i % 3 == 0]
    rules: list[Rule] = []
    while _bad(grow) and _bad(prune) and _bad(grow) < len(grow):
        rule = _grow(grow)

        def worth(r: Rule) -> int:
            hit = _covered(r, prune)
            good = len(hit) - _bad(hit)
            return _bad(hit) - good if good <= (1 - precision) * len(hit) else -good

        shorter = [rule[:n] for n in range(len(rule), 0, -1)]
        rule = max(shorter, key=worth, default=())
        hit = _covered(rule, prune)
        if not rule or len(hit) < 3 or _bad(hit) < precision * len(hit):
            break
        rules.append(rule)
        grow = [r for r in grow if not all(t.holds(r) for t in rule)]
        prune = [r for r in prune if not all(t.holds(r) for t in rule)]
    return rules


def passes(rules: Sequence[Rule], values: dict[str, Column]) -> Column:
    """False for what any rule picks, as one conditional with the rules in order."""
    verdict = None
    for rule in rules:
        test = F.lit(True)
        for t in rule:
            test = test & (values[t.feature] >= t.value if t.above else values[t.feature] <= t.value)
        verdict = F.when(test, F.lit(False)) if verdict is None else verdict.when(test, F.lit(False))
    return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def training_rows(measured: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS) -> list[dict]:
    """Features of labelled documents with ``bad``: up to ``limit``, the first by a hash of doc_id.

    ``labels`` has ``doc_id`` and ``quality``, 0 for bad; other rows are skipped.
    """
    marks = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = measured.join(marks, "doc_id").select(
        *[v.alias(k) for k, v in features("stats").items()], (1 - F.col("quality")).cast("int").alias("bad"), "doc_id"
    )
    return sorted((r.asDict() for r in rows.collect()), key=lambda r: (hash((r["doc_id"], 1)), r["doc_id"]))


def judge(measured: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Documents with their statistics, ``base_failed`` and ``kept``.

    The base fails texts of under 10 words, or with over a fifth of the words in
    repeated windows; the rules decide on the rest.
    """
    s = F.col("stats")
    failed = (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])
    return measured.select("doc_id", "stats.*", failed.alias("base_failed"), (~failed & passes(rules, features("stats"))).alias("kept"))
