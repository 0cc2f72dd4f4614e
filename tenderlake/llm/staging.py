"""Intermediate results that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenderlake.session import new_output_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once, as a Parquet table in a new folder under the
    session's shared checkpoint folder, and read it back. The table outlives a
    lost executor, is smaller than a checkpoint, and lets Spark plan the joins
    that follow by its real size."""
    location = new_output_dir(df.sparkSession, job)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
