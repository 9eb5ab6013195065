"""Texts with copies, made up for the tests, and their groups by comparing all pairs."""

import random


def brute(rows, words, percent):
    """Component per row by comparing every pair of texts."""

    def shingles(text):
        w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for c in "\t\n\x0b\x0c\r":
            w = w.replace(c, " ")
        w = [x for x in w.split(" ") if x]
        return {tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()}

    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [b if x == a else x for x in label]
    first = {}
    for (doc, _), x in zip(rows, label):
        first[x] = min(doc, first.get(x, doc))
    return {(doc, len(s), first[x]) for (doc, _), s, x in zip(rows, sets, label)}


def made_up_texts(seed):
    """Random word sequences with edited copies, chains of edits, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(60)]
    passage = rng.choices(words, k=40)
    texts = [None, "", " \n\t", "one", "One", "one two", "ONE  two", "one two"]
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([3, 12, 30, 90, 300]))
        if rng.random() < 0.3:
            base += passage
        for _ in range(rng.choice([1, 1, 2, 9])):
            texts.append(" ".join(base))
            base = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                base[rng.randrange(len(base))] = rng.choice(words)
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]
