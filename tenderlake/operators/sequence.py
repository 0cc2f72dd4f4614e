"""The previous row of each row among rows sharing a key, in a given order.

A window partitioned by the key alone would put every row of one key into one task.
So a hot key is split into consecutive slices, which are worked on apart; one row per
slice is carried over to the slice after it, so no task ever holds a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderlake.session import materialize

_PAYLOAD = "_payload"
_SLICE = "_slice"
_STARTS = "_slice_starts"
_CARRIED = "_carried"
_LOCAL_PREV = "_local_prev"
_TAIL = "_tail"
_PREV_TAIL = "_prev_tail"
#: Sampled rows that make up one slice of a hot key.
_SAMPLED_PER_SLICE = 100


def slice_starts(rows: DataFrame, key: str, order: Sequence[str], slices: int) -> DataFrame:
    """Where to split hot keys: ``key`` and the order of the rows with which its slices
    after the first begin. Only keys that hold about one in ``slices`` of all rows or more
    are split, so there are no more starts than about ``slices``. They come from a
    sample, which decides how even the slices are, but not what is found in them."""
    share = min(1.0, _SAMPLED_PER_SLICE * slices / max(rows.count(), 1))
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    sampled = rows.select(key, *order).sample(share, seed=0).withColumn(_SLICE, place)
    starts = sampled.filter(F.col(_SLICE) % _SAMPLED_PER_SLICE == 0)
    return starts.groupBy(key).agg(F.collect_list(F.struct(*order)).alias(_STARTS))


def previous_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    payload: Column,
    out: str,
    slices: int | None = None,
) -> DataFrame:
    """Add column ``out``: ``payload`` evaluated on the previous row with the
    same ``key`` in ``order`` (ascending; ``order`` must be unique within a
    key), null on a key's first row."""
    spark = df.sparkSession
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    rows = materialize(df, "sequence_rows")
    # Computed once, so that both branches below (and any retried task) split alike.
    starts = materialize(slice_starts(rows, key, order, n), "slice_starts")
    place = F.struct(*order)
    begun = F.size(F.filter(_STARTS, lambda start: start <= place))
    placed = rows.join(F.broadcast(starts), key, "left").withColumn(_SLICE, F.when(F.col(_STARTS).isNull(), 0).otherwise(begun))
    last = F.max_by(F.struct(*df.columns), place).alias(_TAIL)
    tails = placed.filter(F.col(_STARTS).isNotNull()).groupBy(key, _SLICE).agg(last)
    carried = tails.select(f"{_TAIL}.*", (F.col(_SLICE) + 1).alias(_SLICE), F.lit(True).alias(_CARRIED))
    # Dealt out before the payload is made, so that the rows travel without it.
    dealt = placed.select(*df.columns, _SLICE, F.lit(False).alias(_CARRIED)).unionByName(carried).repartition(key, _SLICE)
    before = F.lag(payload).over(Window.partitionBy(key, _SLICE).orderBy(*order))
    return dealt.withColumn(out, before).filter(~F.col(_CARRIED)).drop(_SLICE, _CARRIED)


def next_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    row_id: str,
    payload: Column,
    out: str,
) -> DataFrame:
    """Add column ``out``: ``payload`` evaluated on the next row with the same
    ``key`` in ``order``, null on a key's last row. ``row_id`` must identify
    rows uniquely: a row's next is the row whose previous it is."""
    linked = previous_in_order(df, key, order, F.col(row_id), "_prev_id")
    successors = linked.filter(F.col("_prev_id").isNotNull()).select(
        F.col("_prev_id").alias(row_id), payload.alias(out))
    return df.join(successors, row_id, "left")


def next_known_in_order(df: DataFrame, key: str, order: Sequence[str], value: Column, out: str, slices: int | None = None) -> DataFrame:
    """Add column ``out``: the first value of ``value`` that is not null on the rows
    after this one with the same ``key`` in ``order``, or null. As above, slices of a
    hot key are worked on apart, and one row per slice carries a value to those before
    it."""
    spark = df.sparkSession
    n = slices or max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    valued = materialize(df.withColumn(_PAYLOAD, value), "sequence_rows")
    placed = materialize(valued.repartitionByRange(n, key, *order).withColumn(_SLICE, F.spark_partition_id()), "sequence")
    first = F.min_by(_PAYLOAD, F.when(F.col(_PAYLOAD).isNotNull(), F.struct(*order))).alias(_TAIL)
    later = Window.partitionBy(key).orderBy(F.desc(_SLICE)).rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(key, _SLICE).agg(first).withColumn(_PREV_TAIL, F.last(_TAIL, ignorenulls=True).over(later)).drop(_TAIL)
    rest_of_slice = Window.partitionBy(key, _SLICE).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn(_LOCAL_PREV, F.last(_PAYLOAD, ignorenulls=True).over(rest_of_slice))
    return local.join(carried, [key, _SLICE]).withColumn(out, F.coalesce(_LOCAL_PREV, _PREV_TAIL)).drop(
        _PAYLOAD, _SLICE, _LOCAL_PREV, _PREV_TAIL)
