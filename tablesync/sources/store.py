"""Versioned table folders: readers see a whole load or none of it.

Layout under a root folder::

    <root>/v000000006/<attempt>/<part>/   Parquet outputs of one attempt
    <root>/v000000006/<attempt>/<part>/_schema.json   the part's schema
    <root>/_commits/v000000006-<millis>-<attempt>.json   commit marker
    <root>/_commits/back-v000000003-<millis>   later versions committed before it are void

An attempt writes all its parts first and its commit marker last.  Readers
resolve the newest committed version (the highest version number, then the
latest commit of it), so a stopped attempt is never visible, publishing a
version again simply commits a newer attempt, and earlier versions stay
intact.  Markers carry small metadata such as the key high-water mark.  A
part's schema is read from its ``_schema.json`` (Parquet readers skip files
starting with ``_``), so reading a version declares its types instead of
inferring them from file footers.  File operations go through the Hadoop
FileSystem API, so the root may be on any shared storage the cluster uses.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Commit:
    version: int
    attempt: str
    meta: dict


class VersionStore:
    """A folder of committed table versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return self._path(self.root).getFileSystem(conf)

    def begin(self, version: int) -> str:
        """Start an attempt at ``version``; returns its folder."""
        return f"{self.root}/v{version:09d}/{uuid.uuid4().hex}"

    def write(self, attempt: str, part: str, df: DataFrame) -> None:
        """Write one part of an attempt, with its schema beside the data files."""
        df.write.mode("errorifexists").parquet(f"{attempt}/{part}")
        self._write_text(f"{attempt}/{part}/{SCHEMA_FILE}", df.schema.json())

    def _write_text(self, path: str, text: str) -> None:
        out = self._fs().create(self._path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str | None:
        fs, target = self._fs(), self._path(path)
        if not fs.exists(target):
            return None
        jvm = self.spark.sparkContext._jvm
        stream = fs.open(target)
        try:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return "\n".join(lines)

    def commit(self, version: int, attempt: str, meta: dict | None = None) -> Commit:
        """Make an attempt visible by writing its marker, after all its parts."""
        body = json.dumps({"version": version, "attempt": attempt, "meta": meta or {}})
        fs = self._fs()
        name = f"v{version:09d}-{int(time.time() * 1000):015d}-{attempt.rsplit('/', 1)[-1]}.json"
        final = self._path(f"{self.root}/_commits/{name}")
        staging = f"{self.root}/_commits/.{name}.tmp"
        self._write_text(staging, body)
        if not fs.rename(self._path(staging), final):
            raise OSError(f"could not commit {final}")
        return Commit(version, attempt, meta or {})

    def publish(self, version: int, parts: dict[str, DataFrame], meta: dict | None = None) -> Commit:
        """Write every part, then commit: the whole version or nothing becomes visible."""
        attempt = self.begin(version)
        for part, df in parts.items():
            self.write(attempt, part, df)
        return self.commit(version, attempt, meta)

    def commits(self) -> list[str]:
        fs = self._fs()
        folder = self._path(f"{self.root}/_commits")
        if not fs.exists(folder):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        back = [(int(n[6:15]), int(n[16:31])) for n in names if n.startswith("back-v")]
        made = [n for n in names if n.startswith("v") and n.endswith(".json")]
        return sorted(n for n in made if not any(v < int(n[1:10]) and int(n[11:26]) <= at for v, at in back))

    def go_back(self, version: int) -> None:
        """Make ``version`` the newest again (0: none); what was committed after it stays on disk unread."""
        self._write_text(f"{self.root}/_commits/back-v{version:09d}-{int(time.time() * 1000):015d}", "")
        time.sleep(0.002)  # so that the next commit is later by the clock

    def latest(self, at_most: int | None = None) -> Commit | None:
        """Newest committed version, optionally not above ``at_most``."""
        names = self.commits()
        if at_most is not None:
            names = [n for n in names if int(n[1:10]) <= at_most]
        if not names:
            return None
        data = json.loads(self._read_text(f"{self.root}/_commits/{names[-1]}"))
        return Commit(int(data["version"]), data["attempt"], data.get("meta", {}))

    def history(self) -> list[Commit]:
        """The newest commit of every committed version, in version order."""
        out: list[Commit] = []
        versions = sorted({int(n[1:10]) for n in self.commits()})
        for v in versions:
            out.append(self.latest(at_most=v))
        return out

    def read(self, part: str, commit: Commit | None = None) -> DataFrame:
        """Read ``part`` of a commit (the newest by default)."""
        commit = commit or self.latest()
        if commit is None:
            raise FileNotFoundError(f"nothing committed under {self.root}")
        path = f"{commit.attempt}/{part}"
        schema = self._read_text(f"{path}/{SCHEMA_FILE}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType.fromJson(json.loads(schema)))
        return reader.parquet(path)
