import os
import random

import numpy as np

from tablesync.llm.packing import best_fit, cut_documents, fewest_sequences, pack
from tablesync.llm.staging import Staging


def fewest_by_search(lengths, capacity):
    """The smallest number of sequences, by trying every placement."""
    best = len(lengths)

    def place(rest, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if not rest:
            best = len(rooms)
            return
        for i in range(len(rooms)):
            if rooms[i] >= rest[0] and rooms[i] not in rooms[:i]:
                place(rest[1:], [*rooms[:i], rooms[i] - rest[0], *rooms[i + 1 :]])
        place(rest[1:], [*rooms, capacity - rest[0]])

    place(sorted(lengths, reverse=True), [])
    return best


def test_bound_never_exceeds_the_best_packing():
    rng = random.Random(2)
    met = 0
    for _ in range(300):
        capacity = rng.choice([6, 10, 13, 24])
        lengths = np.array([rng.randint(1, capacity) for _ in range(rng.randint(1, 8))])
        best = fewest_by_search(lengths.tolist(), capacity)
        bound = fewest_sequences(np.bincount(lengths, minlength=capacity + 1), capacity)
        assert bound <= best <= best_fit(lengths, capacity)[0].max() + 1
        met += bound == best
    assert met > 270


def test_every_piece_has_its_place_without_gaps(spark, monkeypatch):
    monkeypatch.setattr("tablesync.llm.packing.PARTITION_PIECES", 40)
    rng = random.Random(3)
    rows = [(i, "word " * rng.randint(0, 60)) for i in range(300)] + [(7, None), (7, None), (None, "x"), (1008, "y " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    staging = Staging(spark, "test")
    got = pack(cut_documents(docs, path, 0, 64), 64, staging).toPandas()
    assert got.query("piece == 0").shape[0] == len(rows)
    for _, seq in got.groupby("sequence_id"):
        seq = seq.sort_values("offset")
        assert seq["offset"].tolist() == [0, *seq["length"].cumsum().tolist()[:-1]] and seq["length"].sum() <= 64
    assert got["sequence_id"].nunique() <= fewest_sequences(np.bincount(got["length"], minlength=65), 64) + 4
    long = got[got["doc_id"] == 1008].query("length == 64 or piece == 0").sort_values("piece")
    assert len(long) > 50 and (long["length"].iloc[1:] == 64).all()
    assert pack(cut_documents(docs.limit(0), path, 0, 64), 64, staging).count() == 0
