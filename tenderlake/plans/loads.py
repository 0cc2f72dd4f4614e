"""End-to-end loads into the keyed contract table.

A load judges and normalizes records, sets rejected ones aside in a
quarantine table, drops valid records whose id is empty, and upserts the
rest in their order. It writes a new complete snapshot of the table only
when it changes something, and records its counters beside the snapshot.
Re-running a load on the same inputs yields the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.operators import filters
from tenderlake.operators import normalize as N
from tenderlake.operators import paging as P
from tenderlake.operators import upsert as U
from tenderlake.operators.filters import key_present
from tenderlake.plans import paging as jobs_paging
from tenderlake.plans.batches import commit, read_store
from tenderlake.plans.feed import QUARANTINE_COLUMNS, read_feed, write_quarantine
from tenderlake.session import materialize, new_output_dir
from tenderlake.sources.keyed_table import KeyedTable


@dataclass
class LoadResult:
    """What a load did: the table afterwards, its counters (one row, or one
    per group), the snapshot written (None when nothing changed) and where
    rejected records went."""

    table: DataFrame
    counters: DataFrame
    snapshot: int | None
    quarantine: str | None


def apply_load(table: KeyedTable, ops: DataFrame, order: Sequence[str], group: Sequence[str] = ()) -> LoadResult:
    """Upsert ``ops`` into ``table`` in ``order`` as one load.

    Counters are computed against the current snapshot and saved beside the
    table when the load changes it.
    """
    spark = table.spark
    current = table.current()
    keyed = ops.filter(key_present(F.col(S.KEY)))
    keyless = ops.filter(~key_present(F.col(S.KEY)) | F.col(S.KEY).isNull())
    counts = U.counters(keyless, U.with_predecessors(current, keyed, order, group), group)
    if group:
        counts = counts.checkpoint() if spark.sparkContext.getCheckpointDir() else counts.cache()
    else:
        counts = spark.createDataFrame([tuple(counts.first())], counts.schema)
    snapshot = commit(table, keyed, tuple(order))
    if snapshot is not None:
        counts.write.mode("overwrite").parquet(f"{table.location}/load_counters/snapshot={snapshot:06d}")
    return LoadResult(table.current(), counts, snapshot, None)


def contract_table(spark: SparkSession, data_dir: str, location: str | None) -> KeyedTable:
    """The keyed contract table at ``location`` (a new folder when None),
    starting from the landed ``contracts_store``."""
    return KeyedTable(spark, location or new_output_dir(spark, "contracts"), S.STORE_SCHEMA,
                      base=read_store(spark, data_dir))


def load_feed_window(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str | None = None,
    uf: str | None = None,
    modality: int | str | None = None,
    run_date: dt.date | None = None,
    location: str | None = None,
    quarantine: str | None = None,
) -> LoadResult:
    """The daily run over the landed feed: records published in
    ``[start, end]`` (each missing bound is the day before ``run_date``),
    optionally of one state and method, in landing order."""
    feed = read_feed(spark, data_dir)
    feed = filters.filter_date_window(feed, "pub_date", start, end, run_date or dt.date.today())
    feed = filters.filter_state(feed, "uf", uf)
    feed = filters.filter_modality(feed, "modality_code", modality)
    judged = materialize(N.dedupe_by(
        N.normalize(feed).select(*S.FIELD_NAMES, *[c for c in QUARANTINE_COLUMNS if c != "raw_json"],
                                 _of_rejected("raw_json"), N.VALID),
        "record_seq",
    ), "feed_load")
    target = quarantine or new_output_dir(spark, "feed_quarantine")
    write_quarantine(judged.filter(~F.col(N.VALID)).select(*QUARANTINE_COLUMNS), target)
    ops = N.valid_only(judged).select(*S.FIELD_NAMES, "landed_at", "record_seq")
    result = apply_load(contract_table(spark, data_dir, location), ops, ("landed_at", "record_seq"))
    result.quarantine = target
    return result


def load_feed_window_into_store(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "2024-03-01",
    end: str | None = "2024-03-31",
    uf: str | None = None,
    modality: int | str | None = None,
) -> DataFrame:
    """The contract table after loading the feed records published in a date
    window (by default March 2024, no state or method filter)."""
    return load_feed_window(spark, data_dir, start, end, uf, modality).table


def _of_rejected(raw: str) -> Column:
    """Raw text where a record was rejected; of valid ones a load needs the fields only."""
    return F.when(~F.col(N.VALID), F.col(raw)).alias(raw)


def extract_records(spark: SparkSession, data_dir: str, raw_text: Column) -> DataFrame:
    """The records of every requested scan that runs to its end, judged and
    normalized: the 25 fields, ``scan_id``, ``page``, ``pos``, ``requested_at``,
    ``raw_text``, ``errors`` and ``valid``.

    Settings are validated first; scans with invalid settings or without
    landed responses are skipped. A scan keeps the pages of its walk, capped
    by its page cap; a counted page that failed, or a page up to its stop
    that was never landed, fails the scan and it has no records.
    """
    settings = jobs_paging.valid_settings(spark, data_dir).select("scan_id", "max_pages")
    requests = jobs_paging.read_table(spark, data_dir, jobs_paging.SCAN_REQUESTS).select("scan_id", "requested_at")
    latest = P.latest_responses(jobs_paging.read_responses(spark, data_dir)).join(
        settings.select("scan_id"), "scan_id", "left_semi")
    walks = P.truncate(P.decode_pages(latest), caps=settings)
    records = P.explode_items(P.decode_pages(P.counted_responses(latest, walks)), keep_parsed=True)
    judged = N.dedupe_by_keys(
        N.normalize_parsed(records, "record", "record_is_object").select(
            *S.FIELD_NAMES, *jobs_paging.RECORD_KEY, raw_text, N.ERRORS, N.VALID),
        jobs_paging.RECORD_KEY,
    )
    return judged.join(requests, "scan_id")


#: The order in which the records of a run are upserted.
RUN_ORDER = ("requested_at", "scan_id", "page", "pos")


def run_scans(spark: SparkSession, data_dir: str, location: str | None = None,
              quarantine: str | None = None) -> LoadResult:
    """Run every requested scan end to end, in request order, each on the
    table the previous one left.

    Rejected records are quarantined, valid ones with a non-empty id upserted
    in (request, page, position) order. Counters are reported per scan and
    count valid records without an id as received.
    """
    judged = materialize(extract_records(spark, data_dir, _of_rejected("record_json")), "scan_run")
    target = quarantine or new_output_dir(spark, "scan_quarantine")
    write_quarantine(judged.filter(~F.col(N.VALID)).select(*jobs_paging.RECORD_KEY, "record_json", N.ERRORS), target)
    ops = N.valid_only(judged.drop("record_json", N.ERRORS))
    result = apply_load(contract_table(spark, data_dir, location), ops, RUN_ORDER, group=("scan_id", "requested_at"))
    result.quarantine = target
    return result


def raw_record_audit_trail(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """For every contract that the end-to-end run writes, the raw record whose values
    it ends with.

    All records that the run extracts, rejected ones included, are first written to
    ``archive`` (a new folder by default) with their place, cleaned id and verdict. A
    contract's last write is then found from ids and places alone, and only the
    records found are read with their text.
    """
    location = archive or new_output_dir(spark, "record_archive")
    extracted = extract_records(spark, data_dir, F.col("record_json"))
    extracted.select(*RUN_ORDER, S.KEY, N.VALID, N.ERRORS, "record_json").write.parquet(location)
    archived = spark.read.parquet(location)
    writers = U.last_writers(archived.filter(F.col(N.VALID)), RUN_ORDER, jobs_paging.RECORD_KEY)
    stored = read_store(spark, data_dir).select(S.KEY, F.lit(True).alias("was_stored"))
    texts = archived.select(*jobs_paging.RECORD_KEY, "record_json")
    return writers.join(texts, list(jobs_paging.RECORD_KEY)).join(stored, S.KEY, "left").select(
        S.KEY, *jobs_paging.RECORD_KEY, "record_json", "writes", F.coalesce("was_stored", F.lit(False)).alias("was_stored"))


def extract_transform_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contract table after running every requested scan end to end."""
    return run_scans(spark, data_dir).table


def load_counters_by_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each scan of the end-to-end run brought to the contract table."""
    return run_scans(spark, data_dir).counters
