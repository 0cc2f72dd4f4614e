"""A keyed table stored as complete Parquet snapshots.

Each load writes the whole resulting table into a new numbered snapshot
folder. Spark's file committer writes ``_SUCCESS`` only once every task has
committed, and readers take the newest snapshot that has it, so the previous
snapshot stays current until a write fully succeeds, and a failed or
interrupted write is simply ignored. One writer at a time is assumed.

Before its first snapshot the table reads as ``base`` (for instance an
existing table to build on) or as empty with the given schema.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SNAPSHOT = re.compile(r"^snapshot=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _snapshot_folders(spark: SparkSession, location: str, committed: bool) -> list[int]:
    fs, root = _fs(spark, location)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        m = _SNAPSHOT.match(status.getPath().getName())
        if not (m and status.isDirectory()):
            continue
        if committed and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.append(int(m.group(1)))
    return sorted(found)


class RepeatedKeyError(ValueError):
    """A table that should have one row per key has more."""


class KeyedTable:
    """A table with one row per ``key``, versioned as complete snapshots."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType,
                 key: str = "id", base: DataFrame | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.key = key
        self.base = base
        self.written: list[int] = []

    def snapshots(self) -> list[int]:
        """Numbers of the committed snapshots, oldest first."""
        return _snapshot_folders(self.spark, self.location, committed=True)

    def snapshot_path(self, number: int) -> str:
        return f"{self.location}/snapshot={number:06d}"

    def current(self) -> DataFrame:
        """The newest committed snapshot, else ``base``, else an empty table."""
        done = self.snapshots()
        if done:
            return self.spark.read.schema(self.schema).parquet(self.snapshot_path(done[-1]))
        if self.base is not None:
            return self.base.select(*[f.name for f in self.schema.fields])
        return self.spark.createDataFrame([], self.schema)

    def require_unique_keys(self) -> None:
        """Fail when the current table holds a key more than once. A load must not
        build on such a table; it stays as it is. Reads the key column only."""
        repeated = self.current().groupBy(self.key).count().filter("count > 1").limit(5).collect()
        if repeated:
            raise RepeatedKeyError(f"{self.location}: {self.key} occurs more than once: {', '.join(str(r[0]) for r in repeated)}")

    def write(self, table: DataFrame) -> int:
        """Write ``table`` as the next snapshot; returns its number. Readers
        keep seeing the previous snapshot until this one is committed."""
        used = _snapshot_folders(self.spark, self.location, committed=False)
        number = (used[-1] + 1) if used else 1
        table.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            self.snapshot_path(number)
        )
        self.written.append(number)
        return number

    def drop_superseded(self, keep: int = 2) -> None:
        """Delete the snapshots that this object wrote, except for the last ``keep``, so
        that a writer of many small loads does not fill the storage. Readers of the
        current snapshot have until the next load but one to finish."""
        while len(self.written) > keep:
            fs, path = _fs(self.spark, self.snapshot_path(self.written.pop(0)))
            fs.delete(path, True)
