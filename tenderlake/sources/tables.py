"""Readers for the landed tables, one Parquet dataset per table name.

Every job takes the folder holding the tables as an argument; nothing here
names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_RECORDS = "feed_records"
API_RESPONSES = "api_responses"
SCAN_REQUESTS = "scan_requests"
CONTRACTS_STORE = "contracts_store"
CONTRACT_BATCHES = "contract_batches"
MODALITIES = "modalities"
RECORDED_SCANS = "recorded_scans"
RECORDED_EXCHANGES = "recorded_exchanges"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a landed table from and the names of its files there:
    the table's own folder, or the one around it if it is a single file."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return table_path(data_dir, name), None
    return data_dir, f"{name}.parquet"
