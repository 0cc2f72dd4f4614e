"""Watching over scans: runs that failed, and what repeated runs of a query show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.operators import normalize as N
from tenderlake.operators import paging as P
from tenderlake.operators.scan_settings import normalize_scan_settings
from tenderlake.plans.paging import read_responses
from tenderlake.session import materialize, prepare
from tenderlake.sources.tables import RECORDED_EXCHANGES, RECORDED_SCANS, SCAN_REQUESTS, read_table

_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def failures_in_a_row(runs: DataFrame) -> DataFrame:
    """Adds ``failures_in_a_row`` to ``runs`` (``requested_at``, ``scan_id``,
    ``failed``): how many runs up to this one have failed since the last success.
    Runs are counted day by day; what a day hands on to the next is one row."""
    in_day = Window.partitionBy("day").orderBy("requested_at", "scan_id")
    counted = runs.withColumn("day", F.to_date("requested_at")).withColumn("nth", F.row_number().over(in_day))
    counted = counted.withColumn("last_success", F.max(F.when(~F.col("failed"), F.col("nth"))).over(in_day.rowsBetween(*_UP_TO_HERE)))
    days = counted.groupBy("day").agg(F.max("last_success").alias("success"), F.count("*").alias("n"))
    by_day = Window.orderBy("day")
    days = days.withColumn("streak", F.count("success").over(by_day.rowsBetween(*_UP_TO_HERE)))
    failed = F.sum(F.col("n") - F.coalesce("success", F.lit(0))).over(Window.partitionBy("streak").orderBy("day").rowsBetween(*_UP_TO_HERE))
    handed_on = days.withColumn("failed_so_far", failed).select("day", F.coalesce(F.lag("failed_so_far").over(by_day), F.lit(0)).alias("before"))
    total = F.col("nth") - F.coalesce("last_success", -F.col("before"))
    return counted.join(handed_on, "day").withColumn("failures_in_a_row", total.cast("long")).drop("day", "nth", "last_success", "before")


def monitor_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested scan that was skipped or failed: at which stage, which settings
    are invalid, which page stopped it and why, and how many runs in a row have failed."""
    requests = read_table(spark, data_dir, SCAN_REQUESTS)
    settings = normalize_scan_settings(requests, name_invalid=True).select("scan_id", "max_pages", "valid", "invalid_settings")
    latest = P.latest_responses(read_responses(spark, data_dir))
    pages = materialize(P.decode_pages(latest).select("scan_id", "page", "outcome", "declared_total"), "page_outcomes")
    walks = P.truncate(pages, caps=settings.filter("valid"))
    stage = (F.when(~F.col("valid"), "settings").when(F.col("last_page").isNull(), "start")
             .when(F.col("failed") | F.col("incomplete"), "extract"))
    runs = requests.select("scan_id", "requested_at").join(settings, "scan_id").join(walks, "scan_id", "left").select(
        "scan_id", "requested_at", stage.alias("stage"), "invalid_settings", F.when(stage == "extract", F.col("last_page") + 1).alias("page"))
    judged = materialize(failures_in_a_row(runs.withColumn("failed", F.col("stage").isNotNull())).filter("failed"), "failed_runs")
    stopped = latest.join(judged.select("scan_id", "page"), ["scan_id", "page"], "left_semi")
    details = P.with_error_detail(stopped).select("scan_id", "detail")
    return judged.join(details, "scan_id", "left").select(
        "scan_id", "requested_at", "stage", "invalid_settings", F.col("page").cast("int"), "detail", "failures_in_a_row")


def compare_repeated_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed between two complete runs of the same query in a recorded API
    session: contracts added, missing or changed in the later run, and the fields that
    differ. Contracts that a run has only in rejected records are left out."""
    prepare(spark)
    scans = read_table(spark, data_dir, RECORDED_SCANS)
    settings = normalize_scan_settings(scans).filter("valid")
    final = P.latest_responses(P.requests_made(read_table(spark, data_dir, RECORDED_EXCHANGES), settings).drop("wait_seconds"))
    final = materialize(final, "recorded_pages")
    walks = materialize(P.truncate(P.decode_pages(final)), "recorded_walks")
    complete = walks.filter("not failed and not incomplete").select("scan_id").join(settings, "scan_id").join(scans.select("scan_id", "requested_at"), "scan_id")
    same_query = Window.partitionBy("date_initial", "date_final", "uf", "modality_code").orderBy("requested_at", "scan_id")
    pairs = complete.select("scan_id", F.lag("scan_id").over(same_query).alias("previous_scan_id")).filter("previous_scan_id is not null")

    records = P.explode_items(P.decode_pages(P.counted_responses(final, walks)), keep_parsed=True)
    judged = N.normalize_parsed(records, "record", "record_is_object").select("scan_id", "page", "pos", *S.FIELD_NAMES, N.VALID)
    valid_place = F.when(F.col(N.VALID), F.struct("page", "pos"))
    versions = materialize(judged.groupBy("scan_id", "id").agg(F.max_by(F.struct(*S.FIELD_NAMES), valid_place).alias("fields")).filter("id <> ''"), "scan_versions")

    later = versions.join(pairs, "scan_id").select("scan_id", "previous_scan_id", "id", F.col("fields").alias("now"), F.lit(True).alias("in_later"))
    earlier = versions.withColumnRenamed("scan_id", "previous_scan_id").join(pairs, "previous_scan_id").select(
        "scan_id", "previous_scan_id", "id", F.col("fields").alias("before"), F.lit(True).alias("in_earlier"))
    both = later.join(earlier, ["scan_id", "previous_scan_id", "id"], "full_outer")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"now.{f}").eqNullSafe(F.col(f"before.{f}")), F.lit(f)) for f in S.FIELD_NAMES]))
    rejected_only = (F.col("in_later") & F.col("now").isNull()) | (F.col("in_earlier") & F.col("before").isNull())
    change = F.when(F.col("in_earlier").isNull(), "added").when(F.col("in_later").isNull(), "missing").when(F.size(differing) > 0, "changed")
    return both.filter(~F.coalesce(rejected_only, F.lit(False))).select(
        "scan_id", "previous_scan_id", "id", change.alias("change"),
        F.when(change == "changed", differing).otherwise(F.array().cast("array<string>")).alias("changed_fields")).filter("change is not null")
