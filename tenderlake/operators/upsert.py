"""Keyed upserts and their load counters.

An upsert applies *operations* (rows carrying a key and the 25 contract
fields, in a total order) to a keyed table: a new key is inserted, an existing
key has all 25 fields overwritten (nulls included) and keeps the columns only
the table has. Applying operations one by one is equivalent to applying, for
each key, only its last operation, which is what makes the upsert a single
aggregation plus one join instead of a sequential loop.

Counters follow the loader's definitions: ``received`` rows, ``operations``
(rows with a usable key), ``matched`` (operations whose key already existed,
in the table or through an earlier operation), ``inserted`` (the rest) and
``updated`` (matched operations that changed at least one field).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.operators.filters import key_present
from tenderlake.operators.sequence import previous_in_order


_LAST = "_last"
_PREV = "_prev"
_STORED = "_stored"


def order_key(order: Sequence[str]) -> Column:
    """A struct that sorts operations in their application order."""
    return F.struct(*[F.col(c) for c in order])


def fields_struct(fields: Sequence[str] = S.VALUE_FIELDS) -> Column:
    return F.struct(*[F.col(c) for c in fields])


def keyed_operations(ops: DataFrame, key: str = S.KEY) -> DataFrame:
    """Operations whose key is neither null nor empty."""
    return ops.filter(key_present(F.col(key)))


def collapse_last(ops: DataFrame, order: Sequence[str], key: str = S.KEY) -> DataFrame:
    """One row per key: the whole row of its last operation in ``order``.

    ``max_by`` is a partial aggregate: every map task keeps one candidate per
    key before the shuffle, so a key holding a large share of the operations
    costs no more than any other. The result stays dealt out by ``key``: joining or
    grouping it by that needs no other shuffle.
    """
    cols = ops.columns
    last = ops.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != key]), order_key(order)).alias(_LAST))
    return last.select(*[F.col(key) if c == key else F.col(f"{_LAST}.{c}").alias(c) for c in cols])


def upsert(
    target: DataFrame,
    ops: DataFrame,
    order: Sequence[str],
    key: str = S.KEY,
    fields: Sequence[str] = S.VALUE_FIELDS,
) -> DataFrame:
    """Apply ``ops`` to ``target`` and return the resulting table, with
    ``target``'s columns.

    Keyless operations are skipped. Each touched key takes the ``fields`` of
    its last operation, nulls included; the table's other columns are kept
    for existing keys and null for new ones; untouched rows are unchanged;
    nothing is deleted.
    """
    last = collapse_last(keyed_operations(ops, key).select(key, *fields, *order), order, key)
    return apply_last(target, last, key, fields)


def is_later(new: Column, stored: Column, order: Sequence[str]) -> Column:
    """Whether an operation comes after the one that wrote the stored row, given the
    ``order`` of both as structs. Any operation comes after a row that has no order."""
    return stored.isNull() | stored[order[0]].isNull() | (new > stored)


def apply_last(target: DataFrame, last: DataFrame, key: str = S.KEY, fields: Sequence[str] = S.VALUE_FIELDS,
               order: Sequence[str] = ()) -> DataFrame:
    """The upsert of operations that are already one per key. Table and
    operations meet in one full outer join on the key. If the table keeps the
    ``order`` of the operations that wrote it (some of ``fields``), only later
    ones overwrite its rows."""
    columns = target.columns
    t = target.alias("t")
    n = last.select(F.col(key), fields_struct(fields).alias(_LAST)).alias("n")
    joined = t.join(n, F.col(f"t.{key}") == F.col(f"n.{key}"), "full_outer")
    touched = F.col(f"n.{_LAST}").isNotNull()
    if order:
        new, stored = (F.struct(*[F.col(f"{side}.{c}").alias(c) for c in order]) for side in (f"n.{_LAST}", "t"))
        touched &= is_later(new, stored, order)
    return joined.select(
        *[
            F.coalesce(F.col(f"n.{key}"), F.col(f"t.{key}")).alias(key) if c == key
            else F.when(touched, F.col(f"n.{_LAST}.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
            if c in fields else F.col(f"t.{c}").alias(c)
            for c in columns
        ]
    )


def last_writers(ops: DataFrame, order: Sequence[str], source: Sequence[str], key: str = S.KEY) -> DataFrame:
    """For each key that ``ops`` write, the ``source`` columns of the operation
    that wrote it last, and ``writes``, how many did."""
    writer = F.max_by(F.struct(*source), order_key(order)).alias(_LAST)
    found = keyed_operations(ops, key).groupBy(key).agg(writer, F.count("*").alias("writes"))
    return found.select(key, f"{_LAST}.*", "writes")


def fields_print(fields: Sequence[str] = S.VALUE_FIELDS) -> Column:
    """A 128-bit fingerprint of a row's fields. Hashes pass over nulls, so where they
    are is hashed, too."""
    absent = F.array(*[F.col(c).isNull() for c in fields])
    return F.struct(F.xxhash64(absent, *fields).alias("a"), F.xxhash64(F.lit(1), absent, *fields).alias("b"))


def with_predecessors(
    target: DataFrame,
    keyed_ops: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    key: str = S.KEY,
    fields: Sequence[str] = S.VALUE_FIELDS,
) -> DataFrame:
    """Each keyed operation (key, ``order`` and ``group`` columns) with what it
    overwrites: ``matched`` (its key existed, in ``target`` or through an earlier
    operation) and ``updated`` (matched, and some field differs from the row it
    overwrites, comparing null-safely). The row overwritten is the previous
    operation on the same key, or for a key's first operation the stored row.
    Only fingerprints of the fields are sorted and joined."""
    stored = target.select(F.col(key), fields_print(fields).alias(_STORED))
    kept = dict.fromkeys([key, *order, *group])
    cur = keyed_ops.select(*kept, fields_print(fields).alias("_print"))
    seq = previous_in_order(cur, key, order, F.col("_print"), _PREV)
    matched = F.col(_PREV).isNotNull() | F.col(_STORED).isNotNull()
    updated = matched & (F.coalesce(_PREV, _STORED) != F.col("_print"))
    return seq.join(stored, key, "left").select(*kept, matched.alias("matched"), F.coalesce(updated, F.lit(False)).alias("updated"))


def counters(keyless: DataFrame, judged_ops: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """``received, operations, inserted, updated, matched`` per ``group``
    (or in total, one row even when empty), in one aggregation: ``keyless``
    are the received rows without a usable key, ``judged_ops`` the keyed
    operations with ``matched`` and ``updated`` from ``with_predecessors``."""
    flags = [*group, "_keyed", "matched", "updated"]
    rows = keyless.select(*group, F.lit(False).alias("_keyed"), F.lit(False).alias("matched"),
                          F.lit(False).alias("updated")).unionByName(
        judged_ops.select(*group, F.lit(True).alias("_keyed"), "matched", "updated")).select(*flags)
    return rows.groupBy(*group).agg(
        F.count(F.lit(1)).cast("bigint").alias("received"),
        F.count_if(F.col("_keyed")).cast("bigint").alias("operations"),
        F.count_if(F.col("_keyed") & ~F.col("matched")).cast("bigint").alias("inserted"),
        F.count_if(F.col("updated")).cast("bigint").alias("updated"),
        F.count_if(F.col("matched")).cast("bigint").alias("matched"),
    )


def change_preview(target: DataFrame, ops: DataFrame, order: Sequence[str], key: str = S.KEY,
                   fields: Sequence[str] = S.VALUE_FIELDS) -> DataFrame:
    """For each key the operations touch: ``insert`` when the table lacks it,
    ``update`` when its last operation changes a field, else ``unchanged``."""
    last = collapse_last(keyed_operations(ops, key).select(key, *fields, *order), order, key)
    return preview_last(target, last, key, fields)


def preview_last(target: DataFrame, last: DataFrame, key: str = S.KEY, fields: Sequence[str] = S.VALUE_FIELDS) -> DataFrame:
    """The preview for operations that are already one per key."""
    stored = target.select(F.col(key), fields_print(fields).alias(_STORED))
    joined = last.select(F.col(key), fields_print(fields).alias(_LAST)).join(stored, key, "left")
    action = (
        F.when(F.col(_STORED).isNull(), F.lit("insert"))
        .when(F.col(_STORED) != F.col(_LAST), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(key, action.alias("action"))
