"""Web archives: write pages as WARC records and read them back in sequence.

One record is one gzip member, so a file can be cut or entered at any record.
The reader holds one chunk at a time: it inflates step by step, takes a record's
length from its Content-Length and checks both digests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.llm.files import open_store
from tablesync.llm.staging import Staging

CHUNK = 1 << 16
RECORD_ID = "<urn:x-page:%s>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """Bare upper-case base-32 SHA-1."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page: str, url: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One compressed record: a response, or a revisit that has all but the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": RECORD_ID % page,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": RECORD_ID % refers_to, "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_warc(pages: DataFrame, staging: Staging, date: str = "1970-01-01T00:00:00Z", least: int = 0) -> DataFrame:
    """Write a record per row of ``page_id, url, html``; returns the files, one row each.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    largest page_id is a response and the others revisit it.  Rows that repeat that
    page_id are responses too.  A null html is an empty payload.

    Every task writes a file of a new name and reports it, so a task that is tried
    again leaves at most a file that nothing names.
    """
    folder = f"{staging.folder}/warc"
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumn("sha1", F.sha1("html"))
    same = rows.where(F.octet_length("html") >= least).groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    rows = rows.join(same.where("n > 1").select("sha1", "last"), "sha1", "left").drop("sha1")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        store, path = open_store(name)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        count = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page, url, html, last in zip(*(batch[c] for c in ("page_id", "url", "html", "last"))):
                    own = "null" if pd.isna(page) else str(int(page))
                    first = None if pd.isna(last) or own == str(int(last)) else str(int(last))
                    out.write(record(own, url, date, html.encode(), first))
                    count += 1
        yield pd.DataFrame({"file": [name], "records": [count]})

    return staging.save(rows.mapInPandas(run, "file string, records long"))


class _Member:
    """The inflated bytes of one gzip member, asked for piece by piece."""

    def __init__(self, stream, left: bytes):
        self.stream, self.rest, self.held = stream, left, b""
        self.inflate = zlib.decompressobj(wbits=31)

    def more(self) -> bool:
        while not self.inflate.eof:
            packed = self.inflate.unconsumed_tail or self.rest or self.stream.read(CHUNK)
            self.rest = b""
            if not packed:
                raise ValueError("the archive ends inside a record")
            found = self.inflate.decompress(packed, CHUNK)
            if found:
                self.held += found
                return True
        return False

    def head(self) -> list[str]:
        """Lines up to the next empty one."""
        while b"\r\n\r\n" not in self.held:
            if not self.more():
                raise ValueError("a record's header does not end")
        head, self.held = self.held.split(b"\r\n\r\n", 1)
        return head.decode().split("\r\n")

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in chunks."""
        while size:
            if not self.held and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            part, self.held = self.held[:size], self.held[size:]
            size -= len(part)
            yield part


def _fields(lines: list[str]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def read_records(stream, payloads: bool = True) -> Iterator[dict]:
    """Records of an open archive in order, each with its header ``fields`` and ``payload_bytes``.

    Raises ``ValueError`` where framing or a digest is wrong.  A revisit has the
    length and digest of the payload it refers to, and no ``payload``.
    """
    left = b""
    while left or (left := stream.read(CHUNK)):
        member = _Member(stream, left)
        fields = _fields(member.head())
        block, whole, body, http = hashlib.sha1(), hashlib.sha1(), [], b""
        inside = False
        for part in member.take(int(fields["content-length"])):
            block.update(part)
            if not inside:
                http += part
                if b"\r\n\r\n" not in http:
                    continue
                http, part = http.split(b"\r\n\r\n", 1)
                inside = True
            whole.update(part)
            if payloads:
                body.append(part)
        if b"".join(member.take(4)) != b"\r\n\r\n" or member.held or member.more():
            raise ValueError("a record does not end where its Content-Length says")
        left = member.inflate.unused_data
        full = fields["warc-type"] != "revisit"
        for kind, found in (("block", block), ("payload", whole)):
            said = fields[f"warc-{kind}-digest"].removeprefix("sha1:")
            if (full or kind == "block") and said != base64.b32encode(found.digest()).decode():
                raise ValueError(f"{fields['warc-record-id']}: its {kind} does not match its digest")
        yield {
            "fields": fields,
            "payload_bytes": int(_fields(http.decode().split("\r\n"))["content-length"]),
            "payload": b"".join(body) if payloads and full else None,
        }


def read_warc(files: DataFrame, payloads: bool = True) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to, url, html`` of all records.

    ``html`` is null for revisits, and left out without ``payloads``.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"]

    def page(name: str | None) -> int | None:
        found = (name or "null>").removesuffix(">").rpartition(":")[2]
        return None if found == "null" else int(found)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name in (name for batch in batches for name in batch["file"]):
            store, path = open_store(name)
            with store.open_input_stream(path, compression=None) as stream:
                rows, held = [], 0
                for x in read_records(stream, payloads):
                    f = x["fields"]
                    html = None if x["payload"] is None else x["payload"].decode()
                    rows.append((page(f["warc-record-id"]), x["payload_bytes"], f["warc-payload-digest"].removeprefix("sha1:"), f["warc-type"], page(f.get("warc-refers-to")), f["warc-target-uri"], html))
                    held += len(html or "") + 200
                    if held > 4_000_000:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
        return out if payloads else out.drop(columns="html")

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    count = max(1, files.count())
    spread = files.select("file").repartition(count)
    return spread.mapInPandas(run, schema + (", html string" if payloads else ""))
