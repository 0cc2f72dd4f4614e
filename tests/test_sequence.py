"""The previous and next row of each row with the same key, also when a key is
split into slices across tasks."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderlake.operators import sequence
from tests.plans import shuffles_of


def test_slices_match_a_window_on_a_hot_key(spark):
    # one key holding most rows, plus ordinary keys and a single-row key
    rows = [("hot", i, f"v{i}") for i in range(400)] + [(f"k{i % 7}", i, f"w{i}") for i in range(60)] + [("one", 0, "x")]
    df = spark.createDataFrame(rows, "k string, o long, v string")
    plain = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("o")))
    split = sequence.previous_in_order(df, "k", ["o"], F.col("v"), "prev", slices=16)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_next_in_order(spark):
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 20), ("b", 3, 30)], "k string, o long, id long")
    got = {r.id: r.nxt for r in sequence.next_in_order(df, "k", ["o"], "id", F.col("o"), "nxt").collect()}
    assert got == {10: 2, 20: None, 30: None}


def test_next_known_value_passes_over_slices(spark):
    rows = [(i, "hot" if i % 3 else f"k{i % 5}", i if i % 7 == 0 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, k string, v int")
    found = {r.id: r.nxt for r in sequence.next_known_in_order(df, "k", ["id"], F.col("v"), "nxt", slices=16).collect()}
    assert found == {i: next((v for j, other, v in rows if j > i and other == k and v is not None), None) for i, k, _ in rows}


def test_rows_travel_once(spark, monkeypatch):
    computed = []
    monkeypatch.setattr(sequence, "materialize", lambda df, job, real=sequence.materialize: computed.append(df) or real(df, job))
    df = spark.range(300).selectExpr("id % 40 AS k", "id AS o", "string(id) AS wide")
    linked = sequence.previous_in_order(df, "k", ["o"], F.struct("o", "wide"), "prev")
    assert sum(shuffles_of(part, "wide") for part in [*computed, linked]) == 1
    assert {r.o: r.prev and tuple(r.prev) for r in linked.collect()} == {o: (o - 40, str(o - 40)) if o >= 40 else None for o in range(300)}


def test_only_hot_keys_are_split(spark):
    hot = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN NULL ELSE string(id) END AS k", "id AS o")
    starts = {r.k: len(r[1]) for r in sequence.slice_starts(hot.filter("k IS NOT NULL"), "k", ["o"], 20).collect()}
    assert starts == {"hot": 10}
    found = {r.o: r.prev for r in sequence.previous_in_order(hot, "k", ["o"], F.col("o"), "prev", slices=20).collect()}
    assert found == {o: o - 3 if o % 3 < 2 and o > 2 else None for o in range(3000)}
    assert sequence.previous_in_order(hot.limit(0), "k", ["o"], F.col("o"), "prev").count() == 0
