"""Repairs of the contract table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenderlake import schema as S
from tenderlake.operators import upsert as U
from tenderlake.plans.batches import ORDER, read_batches, read_store
from tenderlake.session import new_output_dir
from tenderlake.sources.keyed_table import KeyedTable

RESTORED = "restored_fields"
REPAIRED_SCHEMA = T.StructType([*S.STORE_SCHEMA.fields, T.StructField(RESTORED, T.ArrayType(T.StringType()))])


def restored(target: DataFrame, ops: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """The table after applying ``ops``, except that a null does not overwrite a value:
    each field has the latest value that is not null. ``restored_fields`` names the
    fields that would be null otherwise.

    One partial aggregation keeps, for each key and field, the latest value and whether
    the last operation had one.
    """
    place = U.order_key(order)
    known = [F.max_by(f, F.when(F.col(f).isNotNull(), place)).alias(f) for f in S.VALUE_FIELDS]
    absent = F.max_by(F.array(*[F.col(f).isNull() for f in S.VALUE_FIELDS]), place).alias("absent")
    latest = U.keyed_operations(ops).groupBy(S.KEY).agg(*known, absent)
    joined = target.alias("t").join(latest.alias("n"), S.KEY, "full_outer")
    values = {f: F.coalesce(F.col(f"n.{f}"), F.col(f"t.{f}")) for f in S.VALUE_FIELDS}
    names = F.array_compact(F.array(*[F.when(F.get("absent", F.lit(i)) & value.isNotNull(), F.lit(f)) for i, (f, value) in enumerate(values.items())]))
    return joined.select(S.KEY, *[value.alias(f) for f, value in values.items()], F.col(f"t.{S.STORE_EXTRA}"), names.alias(RESTORED))


def restore_overwritten_values(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The contract table after all landed batches, with the values brought back that
    later loads overwrote with nulls. Written as a new complete snapshot."""
    table = KeyedTable(spark, location or new_output_dir(spark, "repaired_contracts"), REPAIRED_SCHEMA)
    table.write(restored(read_store(spark, data_dir), read_batches(spark, data_dir), ORDER))
    return table.current()
