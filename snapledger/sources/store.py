"""Versioned Parquet tables with all-or-nothing runs.

Plain Parquet has no UPDATE, and overwriting a folder while reading it
loses the data. So every run writes its tables into a fresh folder and then
commits by writing a small marker file that names the folder. Readers take
the newest committed run. A run that fails before its marker leaves the
previous version current, and a rerun of a committed run id is skipped,
which makes replays after a stop apply each step once.

Layout under the store root:

    runs/<run_id>/<attempt>/<table>/   Parquet written by one attempt
    runs/<run_id>/_COMMITTED           JSON: attempt folder and run metadata

Nothing here deletes files; an abandoned attempt folder is simply never
named by a marker.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class _Fs:
    """Hadoop FileSystem access, so the same code works on HDFS, S3 or local disk."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _p(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._p(path)
        return bool(fs.exists(p))

    def write_text(self, path: str, text: str) -> None:
        """Write a new file that is there whole or not at all."""
        fs, p = self._p(path)
        _, draft = self._p(f"{path}.{uuid.uuid4().hex}")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p) or not fs.rename(draft, p):
            raise FileExistsError(f"{path} is there already or can't be written")

    def read_text(self, path: str) -> str:
        fs, p = self._p(path)
        stream = fs.open(p)
        try:
            return str(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def list_names(self, path: str) -> list[str]:
        fs, p = self._p(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


class TableStore:
    """Runs of versioned tables under `root` (a shared folder on a cluster)."""

    MARKER = "_COMMITTED"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = _Fs(spark)

    def run_root(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def is_committed(self, run_id: str) -> bool:
        return self.fs.exists(f"{self.run_root(run_id)}/{self.MARKER}")

    def metadata(self, run_id: str) -> dict:
        return json.loads(self.fs.read_text(f"{self.run_root(run_id)}/{self.MARKER}"))

    def committed_runs(self) -> list[str]:
        return [r for r in self.fs.list_names(f"{self.root}/runs") if self.is_committed(r)]

    def begin(self, run_id: str) -> "RunWriter":
        if self.is_committed(run_id):
            raise RuntimeError(f"run {run_id} is already committed")
        return RunWriter(self, run_id, f"{self.run_root(run_id)}/a-{uuid.uuid4().hex[:12]}")

    def table_path(self, run_id: str, table: str) -> str:
        meta = self.metadata(run_id)
        return f"{meta['attempt']}/{table}"

    def read(self, run_id: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.table_path(run_id, table))


class RunWriter:
    """Writes the tables of one run attempt, then commits them together."""

    def __init__(self, store: TableStore, run_id: str, attempt: str):
        self.store = store
        self.run_id = run_id
        self.attempt = attempt
        self.tables: list[str] = []

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
        path = f"{self.attempt}/{table}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        self.tables.append(table)
        return path

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.store.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{self.attempt}/{table}")

    def commit(self, **meta) -> None:
        body = dict(meta, attempt=self.attempt, run_id=self.run_id, tables=self.tables)
        self.store.fs.write_text(f"{self.store.run_root(self.run_id)}/{TableStore.MARKER}",
                                 json.dumps(body, sort_keys=True))
