"""Personal data in text: fixed patterns, and a conditional random field for the rest.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers
in their usual form.  A linear-chain conditional random field over word shapes
adds what is written in other ways.  A word without a digit or ``@`` is never part
of a span, so chains are runs of other words with at most ``GAP`` such words
between them, and only these are decoded, by Viterbi over padded numpy batches.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HIT = re.compile("[0-9@]")
_WORD = re.compile(r"[^ \t-\r]+")
GAP = 1
DIGITS = {"email": (0, 64), "ip": (4, 12), "card": (13, 19), "phone": (7, 15)}
"""How many digits a span that the field adds must have."""

Span = tuple[int, str, int]
"""Start, kind and end (exclusive) in code points."""


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: leftmost matches of each kind, those that fail their check dropped."""
    out, done = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        name = len(before) - len(before.rstrip(_LOCAL))
        host = _HOST.match(text, at) if name else None
        if host:
            out.append((at - name, "email", host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    if not _HIT.search(text):
        return out
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), "ip", m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((m.start(), "card", m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((m.start(), "phone", m.end()))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[1])))


def word_features(word: str) -> list[str]:
    """What the field sees of a word: its shape, its digits and its ends."""
    shape = re.sub(r"[a-z]+", "x", re.sub(r"[A-Z]+", "X", re.sub(r"[0-9]", "0", word)))
    short = re.sub(r"0+", "0", re.sub(r"[^\x00-\x7f]+", "u", shape))
    digits = shape.count("0")
    valid = 13 <= digits <= 19 and passes_luhn("".join(re.findall("[0-9]", word)))
    shape, short_shape = (s if len(s) <= 24 else "long" for s in (shape, short))
    return ["bias", f"shape={shape}", f"short={short_shape}", f"digits={min(digits, 20)}", f"valid={valid}", f"first={short[0]}", f"last={short[-1]}", f"letters={'x' in short or 'X' in short}", f"at={'@' in word}"]


def labelled_table(rows: int = 1000, seed: int = 7) -> list[tuple[list[str], list[int]]]:
    """Small labelled chains; every number and address in them is made up for training."""
    rng = random.Random(seed)

    def d(n: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(n))

    def card() -> str:
        """A number whose check digit is right."""
        body = d(15)
        return next(body + c for c in "0123456789" if passes_luhn(body + c))

    def broken() -> str:
        """A number of the same length that is no card's."""
        number = card()
        return number[:-1] + rng.choice([c for c in "0123456789" if c != number[-1]])

    def fours(mark: str) -> str:
        return mark.join(re.findall("....", card()))

    def name() -> str:
        return "".join(rng.choice("abdeilmnorst") for _ in range(rng.randint(2, 9)))

    def end() -> str:
        return rng.choice(["", "", "", ".", ",", ")", "!", ";"])

    spans = {
        1: [lambda: f"{name()}@{name()}", lambda: f"{name()}.{d(2)}@{name()}.example.com", lambda: f"{name()}{d(2)}[@]{name()}.org", lambda: f"<{name()}@{name()}.net>"],
        2: [lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4)), lambda: "[.]".join(str(rng.randint(0, 255)) for _ in range(4))],
        3: [card, lambda: fours(" "), lambda: fours("."), lambda: fours("-")],
        4: [lambda: f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}", lambda: f"({d(3)}) {d(3)}-{d(4)}", lambda: f"{d(3)}-{d(3)}-{d(4)}", lambda: f"+{d(2)} {d(3)} {d(7)}", lambda: f"{d(3)}.{d(3)}.{d(4)}"],
        0: [broken, broken, lambda: d(rng.randint(1, 5)), lambda: f"{d(1)}.{d(1)}", lambda: f"{d(2)}:{d(2)}", lambda: f"${d(3)}.{d(2)}", lambda: f"{d(2)}/{d(2)}/20{d(2)}", lambda: f"20{d(2)}-{d(2)}-{d(2)}", lambda: f"{d(2)}%", lambda: f"{name()}{d(1)}", lambda: f'"{hashlib.md5(d(5).encode()).hexdigest()}"', lambda: f"v{d(1)}.{d(2)}.{d(1)}", lambda: f"{d(1)},{d(3)},{d(3)}", lambda: f"{d(3)} {d(3)}", lambda: f"ISBN {d(3)}-{d(10)}", lambda: f"{d(rng.randint(6, 12))}", lambda: f"@{name()}", lambda: "@"],
    }
    out = []
    for _ in range(rows):
        words, tags = [], []
        for _ in range(rng.randint(1, 3)):
            kind = rng.choice([0, 0, 0, 0, 1, 2, 3, 4])
            for word in (rng.choice(spans[kind])() + end()).split():
                words.append(word)
                tags.append(kind)
            for _ in range(rng.randint(1, 2)):
                words.append(name() + end())
                tags.append(0)
        out.append((words, tags))
    return out


class WordField:
    """A linear-chain conditional random field with a label per kind, and 0 for none."""

    def __init__(self, rows: list[tuple[list[str], list[int]]], steps: int = 80):
        found = [[word_features(w) for w in words] for words, _ in rows]
        self.index = {f: i for i, f in enumerate(sorted({f for row in found for fs in row for f in fs}))}
        k, longest = len(KINDS) + 1, max(map(len, found))
        width = len(found[0][0])
        self.weights, self.moves = np.zeros((len(self.index) + 1, k)), np.zeros((k, k))
        seen = np.full((len(rows), longest, width), len(self.index))
        tags, mask = np.zeros((len(rows), longest), dtype=int), np.zeros((len(rows), longest))
        for i, (_, own) in enumerate(rows):
            seen[i, : len(own)] = [[self.index[f] for f in fs] for fs in found[i]]
            tags[i, : len(own)], mask[i, : len(own)] = own, 1
        truth = np.eye(k)[tags] * mask[..., None]
        pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        rate_w, rate_m = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(steps):  # ascend the likelihood with steps scaled per weight
            likely, moved = self._marginals(self.weights[seen].sum(axis=2), mask)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, seen, np.broadcast_to((truth - likely)[:, :, None, :], (*seen.shape, k)))
            slope, turn = slope - 0.1 * self.weights, pairs - moved - 0.1 * self.moves
            rate_w, rate_m = rate_w + slope**2, rate_m + turn**2
            self.weights += 0.5 * slope / np.sqrt(rate_w)
            self.moves += 0.5 * turn / np.sqrt(rate_m)
            self.weights[-1] = 0

    def _marginals(self, scores: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label at each word, and the expected label pairs, by forward and backward sums."""
        n, length, k = scores.shape
        moves, own = np.exp(self.moves), np.exp(scores - scores.max(axis=2, keepdims=True))
        ahead, back = np.empty_like(own), np.ones_like(own)
        ahead[:, 0] = own[:, 0] / own[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            step = (ahead[:, t - 1] @ moves) * own[:, t]
            ahead[:, t] = step / step.sum(axis=1, keepdims=True)
        for t in range(length - 2, -1, -1):
            step = (own[:, t + 1] * back[:, t + 1]) @ moves.T
            back[:, t] = np.where(mask[:, t + 1, None] > 0, step / step.sum(axis=1, keepdims=True), 1.0)
        likely = ahead * back
        likely /= likely.sum(axis=2, keepdims=True)
        both = ahead[:, :-1, :, None] * moves * (own * back)[:, 1:, None, :]
        both /= both.sum(axis=(2, 3), keepdims=True)
        return likely * mask[..., None], (both * mask[:, 1:, None, None]).sum(axis=(0, 1))

    def decode(self, chains: list[list[str]]) -> list[np.ndarray]:
        """The most likely labels of every chain; chains of like length share a batch."""
        out: list[np.ndarray] = [np.zeros(0, dtype=int)] * len(chains)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        while order:
            longest = len(chains[order[-1]])
            count = max(1, min(len(order), 200_000 // longest))
            lot, order = order[-count:], order[:-count]
            scores = np.zeros((len(lot), longest, len(self.moves)))
            for row, i in enumerate(lot):
                for t, word in enumerate(chains[i]):
                    scores[row, t] = self._scores(word)
            best, came = scores[:, 0], np.zeros(scores.shape, dtype=np.int8)
            ends = np.array([len(chains[i]) for i in lot])
            for t in range(1, longest):
                paths = best[:, :, None] + self.moves
                came[:, t] = paths.argmax(axis=1)
                best = np.where((ends > t)[:, None], paths.max(axis=1) + scores[:, t], best)
            labels = np.zeros(scores.shape[:2], dtype=int)
            now, every = best.argmax(axis=1), np.arange(len(lot))
            for t in range(longest - 1, -1, -1):
                labels[:, t] = now
                now = np.where(ends > t, came[every, t, now], now) if t else now
            for row, i in enumerate(lot):
                out[i] = labels[row, : ends[row]]
        return out

    def _scores(self, word: str) -> np.ndarray:
        return self.weights[[self.index.get(f, len(self.index)) for f in word_features(word)]].sum(axis=0)


@cache
def word_field() -> WordField:
    """The field trained on :func:`labelled_table`, once per process."""
    return WordField(labelled_table())


def _chains(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words with a digit or ``@``, with up to ``GAP`` other words between and around them."""
    at, chain = 0, []
    while hit := _HIT.search(text, at):
        start = hit.start()
        while start > at and text[start - 1] not in " \t\n\x0b\x0c\r":
            start -= 1
        end = _WORD.match(text, hit.start()).end()
        between = [m.span() for _, m in zip(range(GAP + 1), _WORD.finditer(text, at, start))] if chain else []
        if chain and len(between) > GAP:
            yield chain
            chain = []
        chain += [*between, (start, end)]
        at = end
    if chain:
        yield chain


def find_spans(texts: list[str], field: WordField) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that the field adds beside them."""
    base = [pattern_spans(t) for t in texts]
    owners, places = [], []
    for i, text in enumerate(texts):
        for chain in _chains(text):
            owners.append(i)
            places.append(chain)
    words = [[texts[i][a:b] for a, b in chain] for i, chain in zip(owners, places)]
    added: list[list[Span]] = [[] for _ in texts]
    for i, chain, labels in zip(owners, places, field.decode(words)):
        t = 0
        while t < len(chain):
            until = t + 1
            while until < len(chain) and labels[until] == labels[t]:
                until += 1
            if labels[t]:
                part = texts[i][chain[t][0] : chain[until - 1][1]]
                start = chain[t][0] + len(part) - len(part.lstrip("<[\"'"))
                end = chain[until - 1][1] - (len(part) - len(part.rstrip(".,;:!?>]\"'*#$%&|")))
                kind = KINDS[labels[t] - 1]
                fewest, most = DIGITS[kind]
                digits = "".join(re.findall("[0-9]", texts[i][start:end]))
                sound = passes_luhn(digits) if kind == "card" else kind != "email" or "@" in texts[i][start:end]
                if sound and fewest <= len(digits) <= most:
                    added[i].append((start, kind, end))
            t = until
    for i, spans in enumerate(added):
        taken = np.array([(s, e) for s, _, e in base[i]]).reshape(-1, 2)
        added[i] = [s for s in spans if not ((taken[:, 0] < s[2]) & (taken[:, 1] > s[0])).any()]
    return list(zip(base, added))


def describe(spans: list[Span]) -> str:
    """``kind:start:end`` of all spans by start, then kind, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def mark_personal_data(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` with ``base_spans``, ``spans`` and ``redacted``.

    ``base_spans`` are those of the patterns, ``spans`` also those of the field, both
    as ``kind:start:end`` in code points, end exclusive.  ``redacted`` is the text with
    each span replaced by its kind in brackets.  A null text has no spans and stays
    null.  Columns of ``docs`` with the names of the added ones are replaced.
    """
    added = ["base_spans", "spans", "redacted"]
    docs = docs.drop(*added)
    field = docs.sparkSession.sparkContext.broadcast(word_field())

    @F.pandas_udf("base_spans string, spans string, redacted string")
    def mark(texts: pd.Series) -> pd.DataFrame:
        rows = []
        plain = [t or "" for t in texts]
        for text, own, (base, more) in zip(texts, plain, find_spans(plain, field.value)):
            parts, at = [], 0
            for start, kind, end in sorted(base + more, key=lambda s: (s[0], -s[2])):
                if start >= at:
                    parts += [own[at:start], f"[{kind}]"]
                at = max(at, end)
            rows.append((describe(base), describe(base + more), None if text is None else "".join([*parts, own[at:]])))
        return pd.DataFrame(rows, columns=added)

    return docs.withColumn("_found", mark(F.col("text").cast("string"))).select(*docs.columns, "_found.*")
