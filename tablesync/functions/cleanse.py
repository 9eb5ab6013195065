"""Column cleansing by character class, then trimming, then case folding.

A rule is a character class plus an action.  The class is either a named class
(``:print:``, ``:alpha:`` ... in any case) or a literal, case-sensitive set of
its own characters.  The action is space-separated words:

* ``KEEP`` (default) keeps only the class's characters; ``DELETE`` removes them.
* ``STRIP`` trims U+0020 at both ends, else ``LTRIM`` at the left, else ``RTRIM``.
* ``UPPER`` upper-cases, else ``LOWER`` lower-cases (Unicode case mapping).

The steps always run in that order and null stays null.  Everything compiles to
native Spark expressions (``regexp_replace``, ``trim``, ``upper``...), so a
cleansing job is one narrow projection with no Python worker, and a value of
any length is cleansed in full in one linear regex pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Named character classes, as Java-regex character-set bodies over code points.
NAMED_CLASSES = {
    ":print:": r"\x20-\x7E",
    ":alnum:": r"a-zA-Z0-9",
    ":alpha:": r"a-zA-Z",
    ":upper:": r"A-Z",
    ":lower:": r"a-z",
    ":punct:": r"\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E",
    ":ascii:": r"\x00-\x7F",
    ":cntrl:": r"\x00-\x1F\x7F",
    ":blank:": r"\x09\x20",
    ":graph:": r"\x21-\x7E",
    ":space:": r"\x09-\x0D\x20",
    ":word:": r"a-zA-Z0-9_",
    ":xdigits:": r"a-fA-F0-9",
}

# Words an action may contain, compared without case.
ACTION_WORDS = ("KEEP", "DELETE", "STRIP", "LTRIM", "RTRIM", "UPPER", "LOWER")

DEFAULT_CLASS = ":print:"
DEFAULT_ACTION = "KEEP"


@dataclass(frozen=True)
class CleanRule:
    """A validated rule: the regex set body, whether to delete it, trim and case."""

    char_class: str
    set_body: str
    delete: bool
    trim: str | None
    case: str | None


def _is_named(char_class: str) -> bool:
    return len(char_class) >= 2 and char_class.startswith(":") and char_class.endswith(":")


def _action_words(action: str) -> list[str]:
    return [w for w in action.split(" ") if w]


def rule_problems(char_class: str | None, action: str | None) -> list[str]:
    """Reasons a rule cannot run; empty when it is valid."""
    problems = []
    if char_class is None:
        problems.append("null_class")
    if action is None:
        problems.append("null_action")
    if char_class is not None and _is_named(char_class) and char_class.lower() not in NAMED_CLASSES:
        problems.append("unknown_class")
    if action is not None and any(w.upper() not in ACTION_WORDS for w in _action_words(action)):
        problems.append("unknown_action_word")
    return problems


def _literal_set(chars: str) -> str:
    return "".join(f"\\x{{{ord(ch):X}}}" for ch in chars)


def _range_set(chars: str) -> str:
    """Like a literal set, but ``x-y`` stands for every character from x to y."""
    parts, i = [], 0
    while i < len(chars):
        span = chars[i : i + 3]
        if len(span) == 3 and span[1] == "-":
            if span[0] > span[2]:
                raise ValueError(f"invalid character range {span!r}")
            parts.append(f"{_literal_set(span[0])}-{_literal_set(span[2])}")
            i += 3
        else:
            parts.append(_literal_set(span[0]))
            i += 1
    return "".join(parts)


def parse_rule(
    char_class: str | None = DEFAULT_CLASS, action: str | None = DEFAULT_ACTION, ranges: bool = False
) -> CleanRule:
    """Validate a rule and resolve it once, on the driver.

    A custom class is a literal set unless ``ranges`` is true.
    """
    problems = rule_problems(char_class, action)
    if problems:
        raise ValueError(f"invalid cleansing rule ({char_class!r}, {action!r}): {', '.join(problems)}")
    body = NAMED_CLASSES.get(char_class.lower()) if _is_named(char_class) else (_range_set if ranges else _literal_set)(char_class)
    words = {w.upper() for w in _action_words(action)}
    trim = "both" if "STRIP" in words else "left" if "LTRIM" in words else "right" if "RTRIM" in words else None
    case = "upper" if "UPPER" in words else "lower" if "LOWER" in words else None
    return CleanRule(char_class, body, "DELETE" in words, trim, case)


def _keep_or_delete(col: Column, rule: CleanRule) -> Column:
    """A rule's first step: only the characters that it leaves."""
    if rule.set_body:
        return F.regexp_replace(col, f"[{rule.set_body}]+" if rule.delete else f"[^{rule.set_body}]+", "")
    return col if rule.delete else F.when(col.isNotNull(), F.lit(""))


_TRIMS = {"both": F.trim, "left": F.ltrim, "right": F.rtrim}
_CASES = {"upper": F.upper, "lower": F.lower}


def apply_rule(col: Column, rule: CleanRule) -> Column:
    """Cleanse one column with an already parsed rule."""
    out = _keep_or_delete(col, rule)
    for step, ways in ((rule.trim, _TRIMS), (rule.case, _CASES)):
        out = ways[step](out) if step else out
    return out


def clean_column(col: Column | str, char_class: str = DEFAULT_CLASS, action: str = DEFAULT_ACTION) -> Column:
    """Cleansed form of one column."""
    column = F.col(col) if isinstance(col, str) else col
    return apply_rule(column, parse_rule(char_class, action))


def clean_columns(
    df: DataFrame,
    cols: Sequence[str],
    char_class: str = DEFAULT_CLASS,
    action: str = DEFAULT_ACTION,
    suffix: str | None = None,
    ranges: bool = False,
) -> DataFrame:
    """Cleanse ``cols`` in place, or into ``<col><suffix>`` columns when a suffix is given."""
    rule = parse_rule(char_class, action, ranges)
    target = {(c + suffix if suffix else c): apply_rule(F.col(c), rule) for c in cols}
    return df.withColumns(target)


def rule_problems_frame(rules: DataFrame, id_col: str = "rule_id") -> DataFrame:
    """One row per (rule id, reason) for every rule that cannot run."""
    names = F.array(*[F.lit(n) for n in NAMED_CLASSES])
    words = F.array(*[F.lit(w) for w in ACTION_WORDS])
    cls, act = F.col("char_class"), F.col("action")
    named = cls.like(":%:")
    action_words = F.filter(F.split(act, " "), lambda w: w != "")
    checks = [
        ("null_class", cls.isNull()),
        ("null_action", act.isNull()),
        ("unknown_class", named & ~F.array_contains(names, F.lower(cls))),
        ("unknown_action_word", F.exists(action_words, lambda w: ~F.array_contains(words, F.upper(w)))),
    ]
    reasons = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (
        rules.select(F.col(id_col), F.explode(reasons).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def compare_rules(
    df: DataFrame, col: str, rules: Iterable[tuple[int, str | None, str | None]], keep: Sequence[str] = ()
) -> DataFrame:
    """Apply every valid rule to ``col``: one output row per input row and rule.

    ``rules`` are (rule_id, char_class, action) triples; invalid ones are
    skipped (list them with :func:`rule_problems_frame`).  The data is read once.
    A table of few files is dealt to all cores first, as each row becomes many.
    Rules that leave the same characters share that step; what each of them trims
    and folds comes from a small table of the rules, which is sent to every task.
    """
    compiled = [(rule_id, parse_rule(cls, action)) for rule_id, cls, action in rules if not rule_problems(cls, action)]
    if not compiled:
        raise ValueError("no valid cleansing rule to apply")
    steps = {(r.set_body, r.delete): r for _, r in compiled}
    numbers = {step: i for i, step in enumerate(steps)}
    left = F.array(*[_keep_or_delete(F.col(col), r) for r in steps.values()])
    table = df.sparkSession.createDataFrame(
        [(numbers[r.set_body, r.delete], rule_id, r.trim, r.case) for rule_id, r in compiled], "_step int, rule_id int, _trim string, _case string"
    )
    out = F.col("_left")
    for step, ways in (("_trim", _TRIMS), ("_case", _CASES)):
        chosen = out
        for name, way in ways.items():
            chosen = F.when(F.col(step) == name, way(out)).otherwise(chosen)
        out = chosen
    df, cores = df.select(*keep, col), df.sparkSession.sparkContext.defaultParallelism
    df = df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)
    rows = df.select(*keep, F.posexplode(left).alias("_step", "_left")).join(F.broadcast(table), "_step")
    return rows.select(*keep, "rule_id", out.alias(col))


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def clean_string_sql_body() -> str:
    """SQL expression of ``clean_string(value, class, action)`` over its parameters."""
    named = " ".join(
        f"WHEN {_sql_literal(name)} THEN {_sql_literal(body)}" for name, body in NAMED_CLASSES.items()
    )
    names = ", ".join(_sql_literal(n) for n in NAMED_CLASSES)
    words = ", ".join(_sql_literal(w) for w in ACTION_WORDS)
    wordlist = "transform(filter(split(action, ' '), w -> w != ''), w -> upper(w))"
    body = (
        f"CASE WHEN (char_class LIKE ':%:') THEN (CASE lower(char_class) {named} END) "
        "ELSE concat_ws('', transform(split(char_class, ''), ch -> concat('\\\\x{', hex(ascii(ch)), '}'))) END"
    )
    deleting = f"array_contains({wordlist}, 'DELETE')"
    filtered = (
        f"CASE WHEN char_class = '' THEN (CASE WHEN {deleting} THEN value ELSE nvl2(value, '', NULL) END) "
        f"ELSE regexp_replace(value, concat(CASE WHEN {deleting} THEN '[' ELSE '[^' END, {body}, ']+'), '') END"
    )
    trimmed = (
        f"CASE WHEN array_contains({wordlist}, 'STRIP') THEN trim({filtered}) "
        f"WHEN array_contains({wordlist}, 'LTRIM') THEN ltrim({filtered}) "
        f"WHEN array_contains({wordlist}, 'RTRIM') THEN rtrim({filtered}) "
        f"ELSE {filtered} END"
    )
    cased = (
        f"CASE WHEN array_contains({wordlist}, 'UPPER') THEN upper({trimmed}) "
        f"WHEN array_contains({wordlist}, 'LOWER') THEN lower({trimmed}) "
        f"ELSE {trimmed} END"
    )
    return (
        "CASE WHEN char_class IS NULL THEN raise_error('clean_string: class must not be null') "
        "WHEN action IS NULL THEN raise_error('clean_string: action must not be null') "
        f"WHEN char_class LIKE ':%:' AND NOT array_contains(array({names}), lower(char_class)) "
        "THEN raise_error(concat('clean_string: unknown class ', char_class)) "
        f"WHEN exists({wordlist}, w -> NOT array_contains(array({words}), w)) "
        "THEN raise_error(concat('clean_string: unknown action word in ', action)) "
        f"ELSE {cased} END"
    )


def register_sql(spark: SparkSession, name: str = "clean_string") -> None:
    """Register ``name(value, char_class DEFAULT ':print:', action DEFAULT 'KEEP')`` for SQL.

    The function is a SQL expression, so literal arguments fold into constant
    patterns and it runs inside whole-stage code generation.  Spark SQL passes
    defaults by leaving arguments out or by naming later ones, e.g.
    ``clean_string(last_name, action => 'keep strip')``.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}("
        "value STRING, "
        f"char_class STRING DEFAULT {_sql_literal(DEFAULT_CLASS)}, "
        f"action STRING DEFAULT {_sql_literal(DEFAULT_ACTION)}) "
        f"RETURNS STRING RETURN {clean_string_sql_body()}"
    )
