"""Write a corpus as Simple-8b token files in document order, and read it back."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm import simple8b
from tablesync.llm.files import open_store
from tablesync.llm.staging import Staging
from tablesync.llm.tokens import TextEncoder, encode_documents

INDEX = "doc_id long, part int, file string, at long, n_tokens long"


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, staging: Staging) -> DataFrame:
    """Encode ``text`` in ascending doc_id order, one file per range of documents.

    Returns the index: one row per document with its file, the place of its first
    id there, the number of its ids (with the closing ``end_id``) and ``start``,
    the ids of all documents before it.  Null texts are empty; documents with a
    null doc_id come first; rows that share a doc_id are ordered by text.

    Every task writes a file of a new name and reports it in the index, so a task
    that is tried again leaves at most a file that no index names.
    """
    folder = f"{staging.folder}/ids"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.s8b"
        store, path = open_store(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        index, done, tool = [], 0, TextEncoder(tokenizer)

        def ids() -> Iterator[np.ndarray]:
            nonlocal done
            for batch in batches:
                lengths = []
                for found, ends in encode_documents(tool, batch.column(1), end_id, size=2_000_000):
                    lengths.append(np.diff(ends))
                    yield found
                counts = np.concatenate([np.zeros(0, dtype=np.int64), *lengths])
                where = [pa.array([part] * len(counts), pa.int32()), pa.array([name] * len(counts), pa.string())]
                places = [pa.array(done + np.cumsum(counts) - counts), pa.array(counts)]
                index.append(
                    pa.RecordBatch.from_arrays([batch.column(0), *where, *places], names=["doc_id", "part", "file", "at", "n_tokens"])
                )
                done += int(counts.sum())

        with store.open_output_stream(path) as out:
            simple8b.write(out, ids())
        yield from index

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    index = staging.save(ordered.mapInArrow(run, INDEX))
    held = sorted(index.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0, *[n for _, n in held]])[: len(held)].tolist()
    bases = docs.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(held, before)], "part int, base long")
    return index.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "file", "at"
    )


def _document_ids(index: pd.DataFrame) -> Iterator[np.ndarray]:
    """The ids of each document of one file; ``index`` is its documents in file order."""
    store, path = open_store(index["file"].iloc[0])
    held = np.zeros(0, dtype=np.uint64)
    with store.open_input_file(path) as file:
        parts = simple8b.read(file)
        for need in index["n_tokens"].tolist():
            if len(held) < need:
                more = [held]
                while sum(map(len, more)) < need:
                    more.append(next(parts))
                held = np.concatenate(more)
            yield held[:need]
            held = held[need:]


def read_token_files(index: DataFrame, checksum_only: bool = False) -> DataFrame:
    """Read the indexed files back: each document's ``ids``, or only their CRC-32.

    Ids count as little-endian unsigned 32-bit integers in ``ids_crc32``.
    """

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at", kind="stable")
        sums, ids = [], []
        for found in _document_ids(part):
            sums.append(zlib.crc32(found.astype("<u4").tobytes()))
            if not checksum_only:
                ids.append(found.astype(np.int64))
        out = part[["doc_id", "start", "n_tokens"]].assign(ids_crc32=sums)
        return out if checksum_only else out.assign(ids=ids)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ("" if checksum_only else ", ids array<long>")
    files = max(1, index.select("file").distinct().count())  # the index is small, but what its rows name is not
    return index.repartition(files, "file").groupBy("file").applyInPandas(run, schema)
