"""Versioned Parquet tables.

Parquet has no UPDATE or MERGE, and a query cannot overwrite the files it reads. So every write
of a table lands in a new version folder ``<root>/<table>/v=<millis>-<uuid>``; readers take the
newest version that carries Spark's ``_SUCCESS`` marker. A failed or lost job leaves at most an
unmarked folder that no reader ever picks, so a retried job is safe. One writer per table is
assumed. Superseded versions stay until :meth:`TableStore.retire` deletes them, which it does only for
versions that the same store object wrote.

The root must be a folder every executor can reach (HDFS, object storage, a shared mount). By
default it is a sub-folder of the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_CONF = "orderlens.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CONF = "spark.sql.shuffle.partitions"

# Rows that a task reads from a shuffle of evenly spread rows, at most.
ROWS_PER_TASK = 500_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset on a local master (tests, a laptop) a new folder under the warehouse is set;
    on a cluster an unset value is an error, because the warehouse may then be a machine-local
    folder, which would lose data with its machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on a cluster")
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints/{uuid.uuid4().hex}"
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a shared folder; returns it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


@contextmanager
def shuffles_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """What is computed inside shuffles into enough partitions for so many rows, and never into fewer than the session
    asks for. A task then reads no more when tables grow; adaptive execution joins partitions that stay small."""
    before = spark.conf.get(SHUFFLE_CONF)
    spark.conf.set(SHUFFLE_CONF, max(int(before), -(-rows // ROWS_PER_TASK)))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CONF, before)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def plain_path(path: str) -> str:
    """The path without its scheme and repeated slashes, with one slash at the end, to compare folders."""
    return "/" + "/".join(part for part in path.split(":", 1)[-1].split("/") if part) + "/"


@dataclass
class TableStore:
    """A folder of versioned tables."""

    spark: SparkSession
    root: str
    # Folders written through this object; nothing else is ever deleted.
    written: set[str] = field(default_factory=set, repr=False, compare=False)
    last_stamp: int = field(default=0, repr=False, compare=False)

    @classmethod
    def for_session(cls, spark: SparkSession) -> TableStore:
        """The store named by ``orderlens.store.dir``, else ``<spark.checkpoint.dir>/orderlens``."""
        root = spark.conf.get(STORE_CONF, None) or f"{checkpoint_root(spark)}/orderlens"
        return cls(spark, root.rstrip("/"))

    def workspace(self, name: str) -> TableStore:
        """A fresh, private store under this one, for a job that must start from empty tables."""
        stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        return TableStore(self.spark, f"{self.root}/{name}/{stamp}")

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def versions(self, table: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        fs, base = hadoop_fs(self.spark, self.table_dir(table))
        if not fs.exists(base):
            return []
        found = []
        for status in fs.listStatus(base):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(status.getPath().toString())
        return sorted(found)

    def latest_path(self, table: str) -> str | None:
        found = self.versions(table)
        return found[-1] if found else None

    def _new_version(self, table: str) -> str:
        # Versions sort by this number, so it grows even within a millisecond.
        self.last_stamp = max(int(time.time() * 1000), self.last_stamp + 1)
        return f"{self.table_dir(table)}/v={self.last_stamp:013d}-{uuid.uuid4().hex[:8]}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Store ``df`` as the newest version of ``table`` and return that version's folder."""
        path = self._new_version(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.written.add(path)
        return path

    def write_note(self, table: str, text: str) -> str:
        """Store a small text as the newest version of ``table``, without a Spark job; returns its folder."""
        path = self._new_version(table)
        for name, content in (("note", text), ("_SUCCESS", "")):
            fs, file = hadoop_fs(self.spark, f"{path}/{name}")
            out = fs.create(file)
            out.write(bytearray(content.encode("utf-8")))
            out.close()
        self.written.add(path)
        return path

    def read_note(self, version: str | None) -> str | None:
        """The text in a version folder that :meth:`write_note` returned; None for no folder."""
        if version is None:
            return None
        fs, file = hadoop_fs(self.spark, f"{version}/note")
        stream = fs.open(file)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def wrote(self, folder: str) -> bool:
        """Whether this object wrote ``folder`` or the version that holds it."""
        return any(plain_path(folder).startswith(plain_path(path)) for path in self.written)

    def delete(self, folder: str) -> None:
        """Delete a folder that this object wrote."""
        if not self.wrote(folder):
            raise ValueError(f"not written by this store object: {folder}")
        fs, path = hadoop_fs(self.spark, folder)
        fs.delete(path, True)

    def retire(self, table: str, keep: int = 1) -> list[str]:
        """Delete all but the newest ``keep`` versions of ``table`` that this object wrote; returns their folders.

        ``keep`` is 0 or more. Frames over a deleted version can no longer be computed.
        """
        found = self.versions(table)
        retired = [path for path in found[:len(found) - keep] if self.wrote(path)] if keep < len(found) else []
        for path in retired:
            self.delete(path)
        return retired

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """Newest version of ``table``; an empty frame of ``schema`` if there is none yet."""
        path = self.latest_path(table)
        if path is None:
            if schema is None:
                return None
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def ensure(self, table: str, schema: T.StructType) -> str:
        """Create an empty typed version when the table has none; keep existing rows otherwise."""
        path = self.latest_path(table)
        if path is None:
            path = self.write(table, self.spark.createDataFrame([], schema))
        return path

    def replace(self, table: str, df: DataFrame, schema: T.StructType | None = None) -> DataFrame:
        """Write ``df`` as a new version and return a frame that reads exactly that version."""
        path = self.write(table, df)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
