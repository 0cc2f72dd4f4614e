"""Session settings the jobs rely on, and where jobs put what they write.

Jobs never pick a machine-local folder: written tables, quarantines and
streaming checkpoints go under the session's ``spark.checkpoint.dir`` when the
cluster names one (a shared folder), else under the SQL warehouse folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tenderlake.functions.variants import enable_duplicate_keys


def prepare(spark: SparkSession) -> SparkSession:
    """Settings the record parsing depends on: objects with a repeated key
    keep the last value, as the feed's producers' JSON libraries do."""
    enable_duplicate_keys(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the checkpoint folder the cluster
    names, else the SQL warehouse folder."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    return f"{shared_root(spark)}/tenderlake/{job}/{uuid.uuid4().hex}"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tenderlake",
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are tuned for: AQE on (runtime
    partition coalescing and skew splitting), UTC session time, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )
    return prepare(spark)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for results that several
    later actions read: a reliable checkpoint in the cluster's checkpoint
    folder, or, when the session names none, a Parquet table written to a
    new folder under the shared output root and read back. Either way a lost
    executor does not force the work to be redone from the raw input."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    location = new_output_dir(spark, f"{job}_stage")
    df.write.parquet(location)
    return spark.read.parquet(location)
