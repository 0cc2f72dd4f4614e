"""Jobs over landed upsert batches (``contract_batches``) and the keyed
contract table (``contracts_store``).

Rows landed twice share ``arrival_seq`` and are identical, so they count
once. Operations apply in ``(loaded_at, batch_id, arrival_seq)`` order; a
late batch still overwrites newer data, as the loader has no recency test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.operators import upsert as U
from tenderlake.operators.filters import drop_keyless_rows as _drop_keyless, key_present
from tenderlake.session import materialize, new_output_dir, prepare
from tenderlake.sources.keyed_table import KeyedTable
from tenderlake.sources.tables import CONTRACT_BATCHES, CONTRACTS_STORE, read_table

ORDER = S.BATCH_ORDER


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CONTRACTS_STORE).select(*S.STORE_COLUMNS)


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed operations, each once (copies share ``arrival_seq``)."""
    prepare(spark)
    return read_table(spark, data_dir, CONTRACT_BATCHES).select(*S.BATCH_COLUMNS).dropDuplicates(["arrival_seq"])


def first_batch_id(batches: DataFrame) -> str | None:
    """The batch with the earliest ``loaded_at`` (ties: smallest id)."""
    row = batches.agg(F.min_by("batch_id", F.struct("loaded_at", "batch_id")).alias("b")).first()
    return row["b"] if row else None


def _one_batch(batches: DataFrame, batch_id: str | None) -> DataFrame:
    chosen = batch_id if batch_id is not None else first_batch_id(batches)
    return batches.filter(F.col("batch_id") == F.lit(chosen))


def load_counters(target: DataFrame, ops: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Loader counters for applying ``ops`` to ``target`` in order."""
    keyed = ops.filter(key_present(F.col(S.KEY)))
    keyless = ops.filter(~key_present(F.col(S.KEY)) | F.col(S.KEY).isNull())
    judged = U.with_predecessors(target, keyed, ORDER, group)
    return U.counters(keyless, judged, group)


def drop_keyless_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert operations without a usable key (null or empty) left out;
    every other landed row is kept as it is, copies included."""
    prepare(spark)
    return _drop_keyless(read_table(spark, data_dir, CONTRACT_BATCHES).select(*S.BATCH_COLUMNS))


def collapse_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One operation per key, the last arrival winning; applying the result
    equals applying every operation in order."""
    ops = U.keyed_operations(read_batches(spark, data_dir))
    return U.collapse_last(ops, ORDER).select(*S.BATCH_COLUMNS)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys held by more than one distinct landed row (null and empty
    included), which a one-row-per-key table cannot hold."""
    ops = read_batches(spark, data_dir)
    counts = ops.groupBy(S.KEY).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > 1)


def upsert_by_key(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """The contract table after upserting one batch (by default the earliest)."""
    ops = _one_batch(read_batches(spark, data_dir), batch_id)
    return U.upsert(read_store(spark, data_dir), ops, ORDER)


def load_summary(spark: SparkSession, data_dir: str, batch_id: str | None = None) -> DataFrame:
    """Loader counters for upserting one batch (by default the earliest)."""
    ops = _one_batch(read_batches(spark, data_dir), batch_id)
    return load_counters(read_store(spark, data_dir), ops)


def replay_batches_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract table after applying every landed batch in order."""
    return U.upsert(read_store(spark, data_dir), read_batches(spark, data_dir), ORDER)


def per_batch_load_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loader counters per batch, each batch applied to the table the batches
    before it left. One window pass over the operations ordered per key gives
    every operation's predecessor, so no batch waits for another."""
    out = load_counters(read_store(spark, data_dir), read_batches(spark, data_dir), ("batch_id", "loaded_at"))
    return out.select("batch_id", "loaded_at", "received", "operations", "inserted", "updated", "matched")


def upsert_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry run of loading every batch: per key, insert, update or unchanged."""
    return U.change_preview(read_store(spark, data_dir), read_batches(spark, data_dir), ORDER)


COUNTER_SCHEMA = "received bigint, operations bigint, inserted bigint, updated bigint, matched bigint"


def commit(table: KeyedTable, ops: DataFrame, order: tuple[str, ...]) -> int | None:
    """Apply ``ops`` to ``table`` as one load, reduced to one operation per key once.
    Writes a new complete snapshot and returns its number when that inserts a key or
    changes a stored row; writes nothing otherwise (an empty or keyless load, or a
    replay of a load already applied). A table with a repeated key fails the load."""
    table.require_unique_keys()
    current = table.current()
    keyed = U.keyed_operations(ops).select(S.KEY, *S.VALUE_FIELDS, *order)
    last = materialize(U.collapse_last(keyed, order), "last_operations")
    if U.preview_last(current, last).filter(F.col("action") != "unchanged").isEmpty():
        return None
    return table.write(U.apply_last(current, last))


def write_load(table: KeyedTable, ops: DataFrame) -> DataFrame:
    """Apply ``ops`` to ``table`` as one load and return the load counters."""
    counts = load_counters(table.current(), ops).first()
    commit(table, ops, ORDER)
    return table.spark.createDataFrame([tuple(counts)], COUNTER_SCHEMA)


def write_keyed_table(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Persist every landed batch as one load into the keyed contract table
    (created on first use from the landed ``contracts_store``) and return the
    load counters."""
    table = KeyedTable(spark, location or new_output_dir(spark, "contracts"), S.STORE_SCHEMA,
                       base=read_store(spark, data_dir))
    return write_load(table, read_batches(spark, data_dir))


# --- DuckDB statements of what some jobs return (used by the tests) -------------------------------

_FIELDS = ", ".join(S.VALUE_FIELDS)
_KEYED = "id IS NOT NULL AND id <> ''"
_OPS = "(SELECT DISTINCT * FROM contract_batches)"
_LAST_OPS = f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, batch_id DESC, arrival_seq DESC) AS _k
  FROM {_OPS} WHERE {_KEYED}) WHERE _k = 1)"""
_FIRST_BATCH = "(SELECT arg_min(batch_id, (loaded_at, batch_id)) FROM contract_batches)"


def _applied_sql(ops: str) -> str:
    """The store after applying the last operation of each key in ``ops``."""
    picks = ",\n  ".join(f"CASE WHEN l.id IS NOT NULL THEN l.{f} ELSE s.{f} END AS {f}" for f in S.VALUE_FIELDS)
    return f"""SELECT coalesce(l.id, s.id) AS id,
  {picks},
  s.notes AS notes
FROM contracts_store s FULL OUTER JOIN {ops} l ON s.id = l.id"""


def _counters_sql(ops: str, group: str) -> str:
    """Loader counters of ``ops`` applied in order to the store, by ``group``."""
    changed_prev = " OR ".join(f"o.{f} IS DISTINCT FROM o._p.{f}" for f in S.VALUE_FIELDS)
    changed_stored = " OR ".join(f"o.{f} IS DISTINCT FROM s.{f}" for f in S.VALUE_FIELDS)
    prev = ", ".join(f"{f} := {f}" for f in S.VALUE_FIELDS)
    sel = f"{group}, " if group else ""
    return f"""WITH d AS {ops},
o AS (SELECT *, row_number() OVER w AS _rn, lag(struct_pack({prev})) OVER w AS _p
      FROM d WHERE {_KEYED} WINDOW w AS (PARTITION BY id ORDER BY loaded_at, batch_id, arrival_seq)),
j AS (SELECT o.arrival_seq,
             (o._rn > 1 OR s.id IS NOT NULL) AS matched,
             CASE WHEN o._rn > 1 THEN ({changed_prev}) ELSE (s.id IS NOT NULL AND ({changed_stored})) END AS updated
      FROM o LEFT JOIN contracts_store s ON s.id = o.id)
SELECT {sel}CAST(count(*) AS BIGINT) AS received,
       CAST(count(j.arrival_seq) AS BIGINT) AS operations,
       CAST(count(*) FILTER (WHERE j.arrival_seq IS NOT NULL AND NOT j.matched) AS BIGINT) AS inserted,
       CAST(count(*) FILTER (WHERE j.updated) AS BIGINT) AS updated,
       CAST(count(*) FILTER (WHERE j.matched) AS BIGINT) AS matched
FROM d LEFT JOIN j ON j.arrival_seq = d.arrival_seq
{"GROUP BY " + group if group else ""}"""


DROP_KEYLESS_ROWS_SQL = f"SELECT * FROM contract_batches WHERE {_KEYED}"

COLLAPSE_DUPLICATE_KEYS_SQL = f"SELECT * EXCLUDE (_k) FROM {_LAST_OPS}"

CHECK_UNIQUE_KEY_SQL = f"SELECT id, count(*) AS rows FROM {_OPS} GROUP BY id HAVING count(*) > 1"

REPLAY_BATCHES_INTO_STORE_SQL = _applied_sql(_LAST_OPS)

UPSERT_BY_KEY_SQL = _applied_sql(f"""(SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, batch_id DESC, arrival_seq DESC) AS _k
  FROM {_OPS} WHERE {_KEYED} AND batch_id = {_FIRST_BATCH}) WHERE _k = 1)""")

UPSERT_CHANGE_PREVIEW_SQL = f"""SELECT l.id,
  CASE WHEN s.id IS NULL THEN 'insert'
       WHEN {" OR ".join(f"l.{f} IS DISTINCT FROM s.{f}" for f in S.VALUE_FIELDS)} THEN 'update'
       ELSE 'unchanged' END AS action
FROM {_LAST_OPS} l LEFT JOIN contracts_store s ON s.id = l.id"""

PER_BATCH_LOAD_COUNTERS_SQL = _counters_sql(_OPS, "d.batch_id, d.loaded_at").replace(
    "SELECT d.batch_id, d.loaded_at, ", "SELECT d.batch_id AS batch_id, d.loaded_at AS loaded_at, ")

WRITE_KEYED_TABLE_SQL = _counters_sql(_OPS, "")

LOAD_SUMMARY_SQL = _counters_sql(f"(SELECT DISTINCT * FROM contract_batches WHERE batch_id = {_FIRST_BATCH})", "")
