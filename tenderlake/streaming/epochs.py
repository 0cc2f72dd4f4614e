"""Micro-batch output folders that are safe to replay and to read.

Each micro-batch (epoch) writes into its own folder, replacing whatever an
interrupted attempt of the same epoch left there, so replaying an epoch after
a restart is idempotent. Readers only take folders whose write committed
(they hold ``_SUCCESS``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_EPOCH = re.compile(r"^epoch=(\d+)$")


def epoch_path(root: str, epoch: int) -> str:
    return f"{root.rstrip('/')}/epoch={epoch:09d}"


def write_epoch(df: DataFrame, root: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(epoch_path(root, epoch))


def committed_epochs(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(epoch, path)`` of committed epoch folders under ``root``, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        m = _EPOCH.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(m.group(1)), status.getPath().toString()))
    return sorted(found)


def read_epochs(spark: SparkSession, root: str, schema: T.StructType, with_epoch: bool = False) -> DataFrame:
    """The committed epoch folders under ``root`` as one table (empty when there
    are none), optionally with an ``epoch`` column. All folders are read by one
    scan, so the plan does not grow with the number of epochs."""
    paths = [path for _, path in committed_epochs(spark, root)]
    tagged = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    found = (spark.read.schema(tagged).option("basePath", root).parquet(*paths) if paths
             else spark.createDataFrame([], tagged))
    return found if with_epoch else found.drop("epoch")
