"""Spreading CPU-heavy work across the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` when its scan yields fewer partitions
    than the cluster has cores, so that parsing and cleaning run in parallel.

    A table landed as few large row groups would otherwise be parsed by one
    task. Partitioning by the record key also satisfies a later de-duplication
    on that key, so it adds no second exchange. A large input already read as
    many splits is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)
