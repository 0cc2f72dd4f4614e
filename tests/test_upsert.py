"""Keyed upserts and their counters, on tables built for the test."""

import pytest

from tenderlake.operators import upsert as U
from tenderlake.operators.filters import key_present
from tests.plans import shuffles_of

ORDER = ("seq",)
FIELDS = ("objeto",)


def apply(spark, target_rows, batch_rows):
    target = spark.createDataFrame(target_rows, "id string, objeto string, extra string")
    ops = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(batch_rows)], "seq long, id string, objeto string")
    table = U.upsert(target, ops, ORDER, fields=FIELDS)
    keyed = ops.filter(key_present(ops.id))
    keyless = ops.filter(~key_present(ops.id) | ops.id.isNull())
    counts = U.counters(keyless, U.with_predecessors(target, keyed, ORDER, fields=FIELDS)).first()
    return sorted(tuple(r) for r in table.collect()), tuple(counts)


START = [("1", "a", "x")]
CASES = [
    ([], START, (0, 0, 0, 0, 0)),
    ([("", "b"), (None, "c")], START, (2, 0, 0, 0, 0)),
    ([("1", "a")], START, (1, 1, 0, 0, 1)),
    ([("1", None)], [("1", None, "x")], (1, 1, 0, 1, 1)),
    ([("2", "b"), ("2", "b"), ("2", "c")], START + [("2", "c", None)], (3, 3, 1, 1, 2)),
]


@pytest.mark.parametrize("batch,table,counts", CASES)
def test_upsert_cases(spark, batch, table, counts):
    got_table, got_counts = apply(spark, START, batch)
    assert got_table == sorted(table)
    assert got_counts == counts


def test_first_load_into_empty_table(spark):
    table, counts = apply(spark, [], [("k9", "bridge"), ("k4", "well")])
    assert table == [("k4", "well", None), ("k9", "bridge", None)]
    assert counts == (2, 2, 2, 0, 0)


def test_late_operation_order_wins_and_null_overwrites(spark):
    target = spark.createDataFrame([("1", "old", "keep")], "id string, objeto string, extra string")
    ops = spark.createDataFrame([(3, "1", None), (1, "1", "first"), (2, "1", "second")],
                                "seq long, id string, objeto string")
    assert [tuple(r) for r in U.upsert(target, ops, ORDER, fields=FIELDS).collect()] == [("1", None, "keep")]


def test_change_preview(spark):
    target = spark.createDataFrame([("1", "a", "x"), ("2", "b", "y")], "id string, objeto string, extra string")
    ops = spark.createDataFrame([(1, "1", "a"), (2, "2", "c"), (3, "3", "d"), (4, "", "e")],
                                "seq long, id string, objeto string")
    got = {r.id: r.action for r in U.change_preview(target, ops, ORDER, fields=FIELDS).collect()}
    assert got == {"1": "unchanged", "2": "update", "3": "insert"}


def test_operations_are_shuffled_once(spark):
    target = spark.createDataFrame(START, "id string, objeto string, extra string")
    ops = spark.createDataFrame([(1, "1", "a"), (2, "2", "c")], "seq long, id string, objeto string")
    assert shuffles_of(U.upsert(target, ops, ORDER, fields=FIELDS)) == 2  # the table is the other


def test_only_later_operations_overwrite_rows_with_an_order(spark):
    columns = "id string, objeto string, seq long"
    target = spark.createDataFrame([("old", "a", 5), ("same", "a", 5), ("new", "a", 5), ("base", "a", None), ("left", "a", 1)], columns)
    last = spark.createDataFrame([("old", "b", 4), ("same", "b", 5), ("new", None, 6), ("base", "b", 1), ("added", "b", 1)], columns)
    table = U.apply_last(target, last, fields=("objeto", "seq"), order=("seq",))
    assert {r.id: (r.objeto, r.seq) for r in table.collect()} == {
        "old": ("a", 5), "same": ("a", 5), "new": (None, 6), "base": ("b", 1), "left": ("a", 1), "added": ("b", 1)}
