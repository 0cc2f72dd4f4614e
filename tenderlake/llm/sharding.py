"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal text are linked. They start spread over the shards; in each
round those that are not where most of their group is ask to move there (a group larger
than a shard has several such places), and each shard lets in as many as it has room
for and as leave it in the same round, so that full shards swap documents. The rounds
end when they bring no more documents together. Documents without links fill what is
left, so that shards hold the same number of documents, give or take one.

Documents of a group are alike, so the rounds move numbers of documents per group
and shard; single documents are placed once, at the end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.staging import staged
from tenderlake.sources.tables import read_table

#: The rounds end after so many in a row that bring nothing together. Groups that are
#: spread evenly choose another place in each round, so one such round may be chance.
IDLE_ROUNDS = 2
#: Rows that one task numbers, about.
ROWS_PER_BUCKET = 50_000


def numbered(rows: DataFrame, by: str, order: str, total: int, name: str, size: str = "1") -> DataFrame:
    """``rows`` with gapless numbers from 0 for each value of ``by``; a row takes up
    ``size`` numbers and gets the first. Rows are dealt to buckets by ``order``, so
    that no task has to number a large group alone."""
    buckets = max(1, total // ROWS_PER_BUCKET)
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(order), F.lit(buckets)))
    earlier = (Window.unboundedPreceding, -1)
    before = F.sum("taken").over(Window.partitionBy(by).orderBy("bucket").rowsBetween(*earlier))
    starts = rows.groupBy(by, "bucket").agg(F.sum(F.expr(size)).alias("taken")).withColumn("start", F.coalesce(before, F.lit(0))).drop("taken")
    nth = F.sum(F.expr(size)).over(Window.partitionBy(by, "bucket").orderBy(order).rowsBetween(*earlier))
    return rows.withColumn("nth", F.coalesce(nth, F.lit(0))).join(starts, [by, "bucket"]).withColumn(
        name, F.col("start") + F.col("nth")).drop("bucket", "nth", "start")


def _per_shard(table: DataFrame, shard: str, value: str, n_shards: int) -> list[int]:
    """A total for each shard; as few rows as there are shards reach the driver."""
    found = dict(table.groupBy(shard).agg(F.sum(value)).collect())
    return [int(found.get(s) or 0) for s in range(n_shards)]


def allowed_moves(wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """How many of the documents that want to move from one shard (row) to another
    (column) may do so, if none takes in more than its room and what leaves it."""
    moves = wanted.copy()
    while True:
        coming = moves.sum(axis=0)
        excess = np.maximum(coming - moves.sum(axis=1) - room, 0)
        if not excess.any():
            return moves
        moves -= np.minimum(np.ceil(moves * (excess / np.maximum(coming, 1))).astype(np.int64), moves)


def _propagate(state: DataFrame, capacity: list[int]) -> DataFrame:
    """Move linked documents, given as ``pool``, ``shard`` and their number ``n``."""
    n_shards = len(capacity)
    group = Window.partitionBy("pool")
    apart, idle, round_ = None, 0, 0
    while True:
        room = np.array(capacity) - _per_shard(state, "shard", "n", n_shards)
        has_room = F.get(F.lit(room.tolist()), F.col("shard")) > 0
        standing = F.struct("n", has_room.alias("has_room"), F.xxhash64("pool", "shard", F.lit(round_)).alias("tie"), "shard")
        needed = F.ceil(F.sum("n").over(group) / capacity[0]).cast("int")
        homes = F.slice(F.sort_array(F.collect_list(standing).over(group), asc=False), F.lit(1), F.col("needed"))
        open_homes = F.filter("homes", lambda home: home["n"] < F.get(F.lit(capacity), home["shard"]))
        pick = F.pmod(F.xxhash64("pool", "shard", F.lit(round_)), F.size("open")).cast("int")
        away = (F.size("open") > 0) & ~F.exists("homes", lambda home: home["shard"] == F.col("shard"))
        asking = staged(state.withColumn("needed", needed).withColumn("homes", homes).withColumn("open", open_homes).withColumn(
            "goal", F.when(away, F.get("open", pick)["shard"])).select(
            "pool", "shard", "n", "goal", (F.col("shard") * n_shards + F.col("goal")).alias("way")), "shard_moves")
        wanted = np.zeros((n_shards, n_shards), dtype=np.int64)
        n_asking = 0
        for way, n, rows in asking.where("way is not null").groupBy("way").agg(F.sum("n"), F.count("*")).collect():
            wanted[divmod(way, n_shards)] = n
            n_asking += rows
        idle = idle + 1 if apart is not None and wanted.sum() >= apart else 0
        apart, round_ = int(wanted.sum()), round_ + 1
        if not apart or idle == IDLE_ROUNDS:
            return state
        most = F.get(F.lit(allowed_moves(wanted, room).ravel().tolist()), F.col("way"))
        moving = numbered(asking.where("way is not null"), "way", "pool", n_asking, "before", "n").select(
            "pool", "shard", "goal", F.greatest(F.least("n", most - F.col("before")), F.lit(0)).alias("n")).where("n > 0")
        state = staged(
            asking.select("pool", "shard", "n")
            .unionByName(moving.select("pool", "shard", (-F.col("n")).alias("n")))
            .unionByName(moving.select("pool", F.col("goal").alias("shard"), "n"))
            .groupBy("pool", "shard").agg(F.sum("n").alias("n")).where("n > 0"), "shard_counts")


def balanced_shards(docs: DataFrame, n_shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``n_shards`` shards.

    Returns, per row: ``doc_id``, ``size`` (bytes of the text plus 8), ``text_crc32``,
    ``shard`` and ``slot``, its gapless place there. Shards' row counts differ by one
    at most, and rows with equal text share a shard as far as that allows. Null
    texts have no bytes and are linked with each other; null and repeated ids are
    placed like any others. Other columns are not read.
    """
    text = F.col(text_col)
    rows = staged(docs.select(
        F.col(id_col).alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(text).bitwiseOR(F.lit(1)).alias("pool")), "shard_rows")
    total = rows.count()
    capacity = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]

    dealt = numbered(rows.select("pool", "doc_id", F.lit(0).alias("all")), "all", "doc_id", total, "number")
    spread = dealt.groupBy("pool", (F.col("number") % n_shards).cast("int").alias("shard")).agg(F.count("*").alias("n"))
    linked = spread.withColumn("together", F.sum("n").over(Window.partitionBy("pool"))).where("together > 1").drop("together")
    state = _propagate(staged(linked, "shard_counts"), capacity)

    # Numbers below each bound belong to its shard: for each group, and for the rest.
    upper = F.sum("n").over(Window.partitionBy("pool").orderBy("shard"))
    bounds = state.withColumn("until", upper).groupBy("pool").agg(F.sort_array(F.collect_list(F.struct("until", "shard"))).alias("bounds"))
    free, until = [], 0
    for shard, (most, used) in enumerate(zip(capacity, _per_shard(state, "shard", "n", n_shards))):
        until += most - used
        free.append((until, shard))
    free = F.array(*[F.struct(F.lit(u).cast("long").alias("until"), F.lit(s).alias("shard")) for u, s in free])
    pooled = rows.join(bounds, "pool", "left").withColumn("pool", F.when(F.col("bounds").isNull(), 0).otherwise(F.col("pool")))
    placed = numbered(pooled, "pool", "doc_id", total, "number").withColumn(
        "shard", F.get(F.filter(F.coalesce("bounds", free), lambda b: b["until"] > F.col("number")), F.lit(0))["shard"])
    return numbered(placed.select("doc_id", "size", "text_crc32", "shard"), "shard", "doc_id", total, "slot").select(
        "doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` in 24 shards of equal row counts."""
    return balanced_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
