import io
import os
import random
import tracemalloc

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tablesync.llm import simple8b
from tablesync.llm.staging import Staging
from tablesync.llm.token_files import read_token_files, write_token_files
from tablesync.llm.tokens import TextEncoder

ODD = [
    "", " ", "\n", "a", " a", "a ", "a\n", "\na", "a  b", "a \n b", "a\n\nb", "a\tb c", "it's  we'll x", "  a", "é é ́x",
    "a\x1cb \x1c c", "x y z", "ß ΑΣ ΑΣ.", "<|endoftext|> b<|endoftext|>", "日本語 テキスト", "a\r\nb", "12 345", "🙂 🙂🙂", "\x00a \x00b",
]


def test_remembered_words_give_the_ids_of_whole_texts(data_root):
    rng = random.Random(5)
    bits = ["a", "B's", " ", " ", "\n", "12", "é", "...", "\t", " ", "word", "́", "\x85"]
    texts = ODD + ["".join(rng.choices(bits, k=12)) for _ in range(3000)]
    texts += pq.read_table(data_root / "sf0.001" / "documents.parquet")["text"].to_pylist()
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        plain = Tokenizer.from_file(path)
        ids, ends = TextEncoder(path).encode(texts)
        for text, a, b in zip(texts, ends[:-1], ends[1:]):
            assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_words_are_encoded_once_for_all_marks_and_cases(monkeypatch):
    learned = []
    learn = TextEncoder._learn_words
    monkeypatch.setattr(TextEncoder, "_learn_words", lambda self, fresh: (learned.extend(fresh.to_pylist()), learn(self, fresh)))
    texts = ["x zebra Zebra, zebra. ZEBRA!\nzebra; zebra?! (zebra).", "x zebra: <|ENDOFTEXT|> <|endoftext|>. W\u030aa w\u030aa, Été. été İ. aİ, x"]
    for name, times in (("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 4)):
        learned.clear()
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        ids, ends = TextEncoder(path).encode(texts)
        plain = Tokenizer.from_file(path)
        for text, a, b in zip(texts, ends[:-1], ends[1:]):
            assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids
        assert sum(word.strip().lower() == "zebra" for word in learned) == times


def test_remembered_words_take_little_memory():
    tool = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(f"w{i + k}" for k in range(1000)) for i in range(0, 100_000, 1000)]
    tracemalloc.start()
    tool.encode(texts)
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 50 * 100_000


class _Sized(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    top = (1 << 64) - 1
    cases = [[], [0], [top], [top, top, 0, 15 << 60, 15 << 60], [0] * 5000, [(1 << 60) - 1, 1 << 60]]
    cases += [(rng.integers(0, 2**63, 7000, dtype=np.uint64) >> rng.integers(0, 64, 7000, dtype=np.uint64)).tolist()]
    for case in cases:
        ids = np.array(case, dtype=np.uint64)
        out = _Sized()
        assert simple8b.write(out, np.array_split(ids, 5)) == len(ids)
        assert np.concatenate([np.zeros(0, dtype=np.uint64), *simple8b.read(out, 2)]).tolist() == case
    assert len(simple8b.encode(np.full(3000, 40_000))[0]) <= 3000 / 3 + 3


def test_files_hold_every_document_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i * 7 % 50, t) for i, t in enumerate([*ODD, None, "long word " * 20_000])] + [(3, "again"), (3, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    index = write_token_files(docs, path, 2, Staging(spark, "test"))
    got = sorted(read_token_files(index).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted(i for i, _ in rows)
    plain = Tokenizer.from_file(path)
    start = 0
    for row, (_, text) in zip(got, sorted(rows, key=lambda r: (r[0], r[1] or ""))):
        assert row["ids"] == [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row["start"], row["n_tokens"]) == (start, len(row["ids"]))
        start += row["n_tokens"]
    assert read_token_files(write_token_files(docs.limit(0), path, 2, Staging(spark, "test"))).count() == 0
