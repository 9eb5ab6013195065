import base64
import gzip
import hashlib
import io

import pytest

from tablesync.llm.staging import Staging
from tablesync.llm.warc import read_records, read_warc, record, write_warc


def test_pages_come_back_whole(spark):
    rows = [(1, "http://a/ü b", "<p>é"), (2, None, None), (3, "x\r\ny", ""), (4, "u", "<p>é"), (5, "u", "long " * 100_000), (None, "u", "n"), (4, "u", "<p>é")]
    files = write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), Staging(spark, "test"))
    got = {(r["page_id"], r["html"], r["record_type"], r["refers_to"]) for r in read_warc(files).collect()}
    assert got == {(1, None, "revisit", 4), (2, None, "revisit", 3), (3, "", "response", None), (4, "<p>é", "response", None), (5, "long " * 100_000, "response", None), (None, "n", "response", None)}
    sums = {(r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in read_warc(files, payloads=False).collect()}
    assert sums == {(i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()) for i, _, h in rows}
    assert read_warc(write_warc(spark.createDataFrame([], "page_id long, url string, html string"), Staging(spark, "test"))).count() == 0


def test_damaged_archives_are_refused():
    good = record("1", "u", "1970-01-01T00:00:00Z", b"payload") * 2
    assert [r["payload"] for r in read_records(io.BytesIO(good))] == [b"payload"] * 2
    plain = gzip.decompress(good[: len(good) // 2])
    for bad in (gzip.compress(plain.replace(b"payload\r", b"pay1oad\r")), gzip.compress(plain[:-4]), gzip.compress(plain + b"x"), good[:-9]):
        with pytest.raises(ValueError):  # the text is deliberately corrupted for the test
            list(read_records(io.BytesIO(bad)))
