"""Versions of a contract landed more than once in the record feed.

A contract's versions are its valid normalized records (non-empty id),
ordered by ``landed_at`` then ``record_seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.operators.sequence import next_in_order, previous_in_order
from tenderlake.operators.shared_keys import groups_by_shared_keys
from tenderlake.plans.feed import canonical_feed
from tenderlake.session import materialize

ORDER = ("landed_at", "record_seq")
#: Contracts that agree in all of these are the same purchase.
_SAME_PURCHASE = ("cnpj_contratada", "numero_aviso", "ano_compra", "objeto")


def versions(spark: SparkSession, data_dir: str, newest_only: bool = False) -> DataFrame:
    if newest_only:
        return canonical_feed(spark, data_dir, keep=("landed_at",), last_in=ORDER)
    return canonical_feed(spark, data_dir, keep=("landed_at",)).filter(F.col("id") != "")


def latest_version_per_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest landed version of each contract (greatest ``landed_at``,
    then ``record_seq``), by a partial ``max_by`` aggregation."""
    latest = versions(spark, data_dir, newest_only=True)
    return latest.select(*S.FIELD_NAMES, "record_seq", "landed_at")


def contract_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity interval of every landed version: from its landing to the
    next version's landing; the newest is current."""
    v = versions(spark, data_dir).select("id", "record_seq", "landed_at")
    linked = next_in_order(v, "id", ORDER, "record_seq", F.col("landed_at"), "valid_to")
    return linked.select("id", "record_seq", F.col("landed_at").alias("valid_from"), "valid_to",
                         F.col("valid_to").isNull().alias("is_current"))


def republication_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For consecutive versions of a contract that differ, which of the 25
    fields changed (null equals null, other values compare exactly)."""
    v = versions(spark, data_dir)
    payload = F.struct(F.col("record_seq").alias("record_seq"), *[F.col(n) for n in S.FIELD_NAMES])
    linked = previous_in_order(v, "id", ORDER, payload, "_prev").filter(F.col("_prev").isNotNull())
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_prev.{n}").eqNullSafe(F.col(n)), F.lit(n)) for n in S.FIELD_NAMES
    ]))
    out = linked.select("id", "record_seq", "landed_at", F.col("_prev.record_seq").alias("prev_record_seq"),
                        changed.alias("changed_fields"))
    return out.filter(F.size("changed_fields") > 0)


def link_same_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts that are one purchase under several ids: they share a control number,
    or supplier, notice number, year and description. Each is named with its purchase,
    the smallest of the ids, and the number of contracts that the purchase has."""
    latest = materialize(latest_version_per_contract(spark, data_dir).select("id", "numero_controle_pncp", *_SAME_PURCHASE), "latest_contracts")
    by_number = latest.select("id", F.sha2("numero_controle_pncp", 256).alias("key"))
    complete = latest.dropna(subset=list(_SAME_PURCHASE))
    by_content = complete.select("id", F.sha2(F.to_json(F.struct(*_SAME_PURCHASE)), 256).alias("key"))
    linked = materialize(groups_by_shared_keys(by_number.unionByName(by_content)).withColumnRenamed("group", "purchase_id"), "purchases")
    return linked.join(linked.groupBy("purchase_id").agg(F.count("*").alias("contracts")), "purchase_id").select("id", "purchase_id", "contracts")
