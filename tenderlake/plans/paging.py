"""Jobs over landed API responses (``api_responses``) and scan requests.

Each response body is decoded once per page (latest fetch only), in
parallel; where a scan stops is then found from small per-scan summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.operators import normalize as N
from tenderlake.operators import paging as P
from tenderlake.operators.scan_settings import normalize_scan_settings as _normalize_settings
from tenderlake.plans.feed import canonical_feed, write_quarantine
from tenderlake.session import materialize, new_output_dir, prepare
from tenderlake.sources.tables import API_RESPONSES, RECORDED_EXCHANGES, RECORDED_SCANS, SCAN_REQUESTS, read_table

RECORD_KEY = ("scan_id", "page", "pos")


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, API_RESPONSES).select(*S.RESPONSE_COLUMNS)


def decoded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed page's final response, decoded. Picking the latest
    response already spreads pages over tasks by (scan, page), so a scan with
    many pages is decoded by many tasks."""
    return P.decode_pages(P.latest_responses(read_responses(spark, data_dir)))


def scan_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.truncate(decoded_pages(spark, data_dir))


def exploded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.counted_records(P.latest_responses(read_responses(spark, data_dir)))


def normalized_response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of counted pages, judged and normalized from the record
    as parsed out of its page (no second parse)."""
    records = P.counted_records(P.latest_responses(read_responses(spark, data_dir)), keep_parsed=True)
    return N.normalize_parsed(records, "record", "record_is_object")


# --- settings ----------------------------------------------------------------------------------

def normalize_scan_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested scan's settings validated and normalized, with
    ``valid`` false for requests that cannot run."""
    prepare(spark)
    return _normalize_settings(read_table(spark, data_dir, SCAN_REQUESTS))


def valid_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_scan_settings(spark, data_dir).filter(F.col("valid"))


def scan_paginated_live(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Every request that the scans of a recorded API session take, with its
    answer: pages in turn, failed ones again, up to where each scan ends. All
    attempts are landed as a table at ``landing`` (a new folder by default)."""
    prepare(spark)
    settings = _normalize_settings(read_table(spark, data_dir, RECORDED_SCANS)).filter(F.col("valid"))
    requests = P.requests_made(read_table(spark, data_dir, RECORDED_EXCHANGES), settings)
    location = landing or new_output_dir(spark, "landed_scans")
    requests.write.parquet(location)
    return spark.read.schema(requests.schema).parquet(location)


def plan_catch_up_windows(spark: SparkSession, data_dir: str, first: str = "2021-01-01", last: str = "2026-06-30") -> DataFrame:
    """The publication days from ``first`` to ``last`` that no completed scan has
    covered, as the longest unbroken windows to request next.

    A completed scan has no state or method filter and read all its pages. It
    covers the days of its window that were over when it was requested."""
    settings = valid_settings(spark, data_dir).filter("uf is null and modality_code is null")
    requested = read_table(spark, data_dir, SCAN_REQUESTS).select("scan_id", F.date_sub("requested_at", 1).alias("last_over"))
    complete = (scan_walks(spark, data_dir).filter("not failed and not incomplete").join(settings, "scan_id").join(requested, "scan_id")
                .filter("max_pages is null or max_pages >= last_page"))
    start = F.greatest("date_initial", F.lit(first).cast("date"))
    end = F.least("date_final", "last_over", F.lit(last).cast("date"))
    covered = complete.select(start.alias("start"), end.alias("end")).filter("start <= end").distinct().select(
        F.explode(F.sequence("start", "end")).alias("day")).distinct()
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"))
    # One row per calendar day at most, however many scans there are.
    run = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return days.join(covered, "day", "left_anti").withColumn("run", run).groupBy("run").agg(
        F.min("day").alias("date_initial"), F.max("day").alias("date_final"), F.count("*").cast("int").alias("days")).drop("run")


# --- pages -------------------------------------------------------------------------------------

def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed page's final response classified as records, empty or
    error, with its record count and declared page total."""
    return decoded_pages(spark, data_dir).select("scan_id", "page", "outcome", "record_count", "declared_total")


def truncate_at_last_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan, where paging stops and whether it failed or stayed
    incomplete."""
    return scan_walks(spark, data_dir)


def limit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed responses of scans with valid settings, up to each scan's
    page cap; it limits pages, not rows."""
    caps = valid_settings(spark, data_dir).select("scan_id", "max_pages")
    responses = read_responses(spark, data_dir).join(caps, "scan_id")
    kept = responses.filter(F.col("max_pages").isNull() | (F.col("page") <= F.col("max_pages")))
    return kept.select(*S.RESPONSE_COLUMNS)


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the counted pages of scans that do not fail, one row
    each with its page position, duplicates kept."""
    return exploded_records(spark, data_dir)


def page_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose final response is an error, with the most useful message."""
    errors = P.predicate_barrier(decoded_pages(spark, data_dir)).filter(F.col("outcome") == P.ERROR)
    return P.with_error_detail(errors).select("scan_id", "page", "status", "url", "detail")


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per counted page, per scan and in total; the total row
    exists even when there are no records. Only the pages' own counts are added up."""
    facts = decoded_pages(spark, data_dir).select("scan_id", "page", "outcome", "record_count", "declared_total")
    pages = materialize(facts, "page_counts")
    counted = P.counted_responses(pages, P.truncate(pages))
    by_level = counted.rollup("scan_id", "page").agg(F.sum("record_count").alias("records"), F.grouping_id().alias("_level"))
    total = counted.agg(F.coalesce(F.sum("record_count"), F.lit(0)).alias("records")).select(
        F.lit(None).cast("string").alias("scan_id"), F.lit(None).cast("int").alias("page"), "records")
    return by_level.filter(F.col("_level") < 3).select("scan_id", F.col("page").cast("int"), "records").unionByName(total)


def scan_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan: pages and attempts landed, failed attempts, whether it was
    restarted, the outcome of its page walk and its counted records."""
    rows = read_responses(spark, data_dir).distinct()
    per_page = rows.groupBy("scan_id", "page").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("status").isNull() | (F.col("status") >= 400)).alias("_failed"),
        F.count_if(F.col("attempt") == 1).alias("_firsts"),
    )
    per_scan = per_page.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("_rows").alias("attempts"),
        F.sum("_failed").alias("failed_attempts"),
        F.max(F.col("_firsts") > 1).alias("restarted"),
    )
    latest = P.latest_responses(read_responses(spark, data_dir))
    walks = P.truncate(P.decode_pages(latest))
    counted = P.decode_pages(P.counted_responses(latest, walks, include_incomplete=True)).groupBy("scan_id").agg(
        F.sum("record_count").alias("_records"))
    outcome = (
        F.when(F.col("failed"), F.lit("failed"))
        .when(F.col("incomplete"), F.lit("incomplete"))
        .when(F.col("last_page") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    out = per_scan.join(walks, "scan_id", "left").join(counted, "scan_id", "left")
    return out.select(
        "scan_id",
        F.col("pages").cast("bigint"),
        F.col("attempts").cast("bigint"),
        F.col("failed_attempts").cast("bigint"),
        "restarted",
        outcome.alias("outcome"),
        F.coalesce(F.col("_records"), F.lit(0)).cast("bigint").alias("records"),
    )


def retry_attempt_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages whose final response succeeded, by the attempt it came on."""
    counts = decoded_pages(spark, data_dir).groupBy(F.col("attempt").cast("int").alias("attempt")).agg(
        F.count_if(F.col("outcome") != P.ERROR).alias("pages"))
    return counts.filter(F.col("pages") > 0)


def resume_pending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unfinished scan with valid settings, the page a restart
    should fetch next: its smallest page that is not done (done pages decode
    to records or empty). A scan is finished when every page up to its stop
    (the first empty page, or page 1's declared total capped by the scan's
    page cap) is done; unknown totals and caps bound nothing."""
    settings = valid_settings(spark, data_dir).select("scan_id", "max_pages")
    decoded = decoded_pages(spark, data_dir).join(settings.select("scan_id"), "scan_id", "left_semi")
    summary = decoded.groupBy("scan_id").agg(
        F.min(F.when(F.col("outcome") == P.EMPTY, F.col("page"))).alias("_empty"),
        F.min(F.when(F.col("outcome") == P.ERROR, F.col("page"))).alias("_error"),
        F.max(F.when(F.col("page") == 1, F.col("declared_total"))).alias("_total"),
    ).join(P.first_missing_pages(decoded), "scan_id", "left")
    scans = settings.join(summary, "scan_id", "left")
    bound = F.least(F.when(F.col("_total").isNotNull(), F.greatest(F.col("_total"), F.lit(1))), F.col("max_pages"))
    stop = F.least(F.col("_empty"), bound)
    next_page = F.coalesce(F.least(F.col("_error"), F.col("first_missing")), F.lit(1))
    unfinished = stop.isNull() | (next_page <= stop)
    return scans.filter(unfinished).select("scan_id", next_page.cast("int").alias("next_page"))


# --- records -----------------------------------------------------------------------------------

def normalize_response_records(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The valid records delivered through the paged responses, normalized to
    the 25-field contract with their page position. Rejected records are set
    aside with their reasons in a quarantine table."""
    judged = materialize(N.dedupe_by_keys(
        normalized_response_records(spark, data_dir).select(
            *S.FIELD_NAMES, *RECORD_KEY, F.when(~F.col(N.VALID), F.col("record_json")).alias("record_json"), N.ERRORS, N.VALID), RECORD_KEY),
        "response_records")
    rejected = judged.filter(~F.col(N.VALID)).select(*RECORD_KEY, "record_json", N.ERRORS)
    write_quarantine(rejected, quarantine or new_output_dir(spark, "response_quarantine"))
    return N.valid_only(judged.drop("record_json", N.ERRORS))


def cross_scan_duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract ids delivered more than once across pages or scans."""
    canon = N.canonical_by(normalized_response_records(spark, data_dir), RECORD_KEY)
    keyed = canon.filter(F.col("id") != "")
    counts = keyed.groupBy("id").agg(
        F.count_distinct("scan_id").alias("scans"), F.count(F.lit(1)).alias("occurrences")
    )
    return counts.filter(F.col("occurrences") > 1)


def feed_vs_responses_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract ids that reached only one of the two landings."""
    feed_ids = canonical_feed(spark, data_dir).select("id", F.lit(True).alias("_feed"), F.lit(False).alias("_resp"))
    resp_ids = N.canonical_by(normalized_response_records(spark, data_dir), RECORD_KEY).select(
        "id", F.lit(False).alias("_feed"), F.lit(True).alias("_resp"))
    both = feed_ids.unionByName(resp_ids).filter(F.col("id") != "")
    flags = both.groupBy("id").agg(F.max("_feed").alias("in_feed"), F.max("_resp").alias("in_responses"))
    return flags.filter(F.col("in_feed") != F.col("in_responses"))
