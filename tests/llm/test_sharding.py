import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tenderlake.llm.sharding import balanced_shards, numbered

SCHEMA = "doc_id long, text string, shard int"


def check(rows, n_shards, spark):
    found = balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(3), n_shards).collect()
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in found), key=str) == sorted(
        ((d, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for d, t, _ in rows), key=str)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    counts = [len(slots[s]) for s in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return found


def test_shards_are_even_and_copies_stay_together(spark):
    rows = [(i, f"text {i}", 1) for i in range(600)] + [(1000 + i, f"copy {i // 4}", 1) for i in range(400)]
    found = check(rows, 7, spark)
    homes = defaultdict(set)
    for r in found:
        if r.doc_id >= 1000:
            homes[(r.doc_id - 1000) // 4].add(r.shard)
    assert sum(len(h) == 1 for h in homes.values()) >= 90


def test_a_group_larger_than_a_shard_fills_few_shards(spark):
    found = check([(i, "same" if i < 500 else f"text {i}", 1) for i in range(1000)], 10, spark)
    homes = Counter(r.shard for r in found if r.doc_id < 500)
    assert len(homes) <= 8


@pytest.mark.parametrize("copies", [2, 3])
def test_copies_come_together_where_every_text_has_some(spark, copies):
    found = check([(i, f"text {i // copies}", 1) for i in range(6000)], 24, spark)
    homes = defaultdict(set)
    for r in found:
        homes[r.doc_id // copies].add(r.shard)
    split = sum(len(h) > 1 for h in homes.values())
    assert split <= 24


@pytest.mark.parametrize("rows", [[], [(1, "a", 1)], [(None, None, None)] * 5 + [(3, "", 1)] * 4, [(i, "all alike", 1) for i in range(100)]])
def test_odd_tables(spark, rows):
    check(rows, 24, spark)


def test_numbers_are_gapless_over_buckets(spark):
    table = spark.range(1000).withColumn("g", F.col("id") % 3)
    found = numbered(table, "g", "id", 1000 * 500, "number").collect()
    assert all(sorted(r.number for r in found if r.g == g) == list(range(334 - (g > 0))) for g in range(3))
