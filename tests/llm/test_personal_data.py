"""All addresses and numbers in this module are made up for the test."""

import random
import re

from tablesync.llm.personal_data import (
    KINDS,
    find_spans,
    labelled_table,
    mark_personal_data,
    passes_luhn,
    pattern_spans,
    word_field,
)


def plain_spans(text):
    """The patterns as they stand, searched from the left."""
    found = []
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and passes_luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    for kind, (pattern, test) in tests.items():
        found += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if test(m[0])]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def test_patterns_equal_a_plain_search():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    rng = random.Random(3)
    bits = ["a", "@", "@b.c", ".", "1", "22", "10.0.0.1", "+", "+1 (437) 555-0689", " ", "-", "4111 1111 1111 1111", "é", "300", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 9)))
        assert pattern_spans(text) == plain_spans(text), text


def test_field_labels_chains_it_has_not_seen():
    rows = labelled_table(400, seed=99)
    found = word_field().decode([words for words, _ in rows])
    pairs = [(a, b) for (_, tags), labels in zip(rows, found) for a, b in zip(tags, labels)]
    assert sum(a == b for a, b in pairs) > 0.95 * len(pairs)


def test_added_spans_and_clean_texts():
    texts = ["Call (437) 555-0689 now", "Licensed under CC BY-NC 4.0.", "in 1999 or 2001, page 12", "plain words only", ""]
    found = [more for _, more in find_spans(texts, word_field())]
    assert found == [[(5, "phone", 19)], [], [], [], []]


def test_added_spans_in_texts_unlike_the_training_table():
    """Sentences with a span the patterns miss, marked by braces, and look-alikes that are none."""
    marked = [
        "Please ring the office on {(437) 555-0689} before noon.", "Our line is {437-555-0142}, open all day.",
        "My old number was {437.555.0173} but I moved.", "The card {4111.1111.1111.1111} was charged twice.",
        "Write to {maria@intranet} for the keys.", "The gateway {10[.]20[.]30[.]40} did not answer.",
        "Order 4111111111111112 left the house on 2021-03-04.", "Pages 120-145 of volume 12, 1998 edition.",
        "It costs $1,250.00 or 3.5 % more in 2024.", "Serial 9780306406157123 is printed on the box.",
        "We met @ noon, room 101, at 10:30.", "Version 2.10.3 fixes 14 bugs since 2.9.",
    ]
    right = found = wanted = 0
    for line in marked:
        start, end = line.find("{"), line.find("}") - 1
        text = line.replace("{", "").replace("}", "")
        base, more = find_spans([text], word_field())[0]
        spans = {(a, b) for a, _, b in more}
        want = {(start, end)} if start >= 0 else set()
        assert not base or not want
        right, found, wanted = right + len(spans & want), found + len(spans), wanted + len(want)
        assert all(passes_luhn(re.sub(r"\D", "", text[a:b])) for a, kind, b in more if kind == "card")
    assert right >= 0.8 * wanted and right >= 0.8 * found, (right, found, wanted)


def test_rows_nulls_and_very_long_texts(spark):
    long = "a@b.co " + "x1" * 200_000 + " 1 2" * 20_000
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (3, "é a@b.co 🙂 10.0.0.1."), (4, long)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in mark_personal_data(docs.withColumn("spans", docs.doc_id)).collect()}
    assert got[1]["spans"] == got[2]["spans"] == "" and got[1]["redacted"] is None
    assert got[3]["spans"] == "email:2:8,ip:11:19" and got[3]["redacted"] == "é [email] 🙂 [ip]."
    assert got[4]["base_spans"] == "email:0:6"
    assert mark_personal_data(docs.limit(0)).count() == 0
