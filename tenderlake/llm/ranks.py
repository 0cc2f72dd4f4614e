"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.llm.staging import staged


def ranked(rows: DataFrame, group: str, order: list[str], job: str) -> DataFrame:
    """``rows`` with ``rank``, their place in their group by ``order`` (gapless from
    0), and ``n``, the group's number of rows. Null is a group like any other, and
    nulls come first.

    Rows are dealt to tasks by ranges of group and order, so that many tasks share a
    large group. Each numbers its own rows; how many rows of a group earlier tasks
    have comes from a table of one row for each group and task.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = staged(dealt.withColumn("place", F.monotonically_increasing_id()), job)
    task = F.shiftright("place", 33)
    parts = placed.groupBy(F.col(group).alias("of_group"), task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("size"))
    of_group = Window.partitionBy("of_group")
    before = F.sum("size").over(of_group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select("of_group", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("size").over(of_group).alias("n"))
    return (placed.join(starts, F.col(group).eqNullSafe(F.col("of_group")) & (task == F.col("task")))
            .withColumn("rank", F.col("place") + F.col("shift")).drop("of_group", "task", "shift", "place"))
