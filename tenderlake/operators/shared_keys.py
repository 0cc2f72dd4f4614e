"""Groups of records that share keys, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.session import materialize


def groups_by_shared_keys(keys: DataFrame) -> DataFrame:
    """``keys`` has rows ``id``, ``key``. Returns ``id`` and ``group`` for every id that
    shares a key with another: ids linked by a chain of shared keys, however long, have
    the same group, named by its smallest id.

    Each id starts as its own group. In a round it takes the smallest group found under
    any of its keys and then the group of that group, so that names travel twice as far
    with every round. Minima are aggregated partially; a key that very many ids share is
    never gathered in one place.
    """
    pairs = keys.dropna().distinct()
    shared = pairs.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    pairs = materialize(pairs.join(shared, "key", "left_semi"), "shared_keys")
    groups = materialize(pairs.select("id", F.col("id").alias("group")).distinct(), "key_groups")
    while True:
        lowest = pairs.join(groups, "id").groupBy("key").agg(F.min("group").alias("group"))
        near = materialize(pairs.join(lowest, "key").groupBy("id").agg(F.min("group").alias("group")), "key_groups")
        beyond = near.select(F.col("id").alias("group"), F.col("group").alias("next"))
        found = materialize(near.join(beyond, "group").select("id", F.least("group", "next").alias("group")), "key_groups")
        if found.join(groups, ["id", "group"], "left_anti").isEmpty():
            return found
        groups = found
