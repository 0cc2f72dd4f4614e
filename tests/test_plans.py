"""Physical plans: filters reach the scan, each record text is parsed once,
and no Python runs per row."""

import re

from tenderlake.plans import batches, feed, paging
from tests.conftest import data_root

DATA = f"{data_root()}/sf0.01"


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parses(plan: str) -> int:
    return len(re.findall(r"parseJson", plan))


def test_flagship_plan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    plan = plan_of(feed.flagship_state_modality_window(spark, DATA))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters" in scan and "EqualTo(uf,DF)" in scan and "EqualTo(modality_code,6)" in scan
    assert "GreaterThanOrEqual(pub_date" in scan
    assert "ReadSchema: struct<record_seq:bigint,pub_date:date,uf:string,modality_code:int,raw_json:string>" in scan
    assert parses(plan) == 1


def test_one_parse_per_record_and_no_python(spark):
    once = (feed.project_canonical(spark, DATA), feed.validation_summary(spark, DATA),
            feed.rejected_records(feed.read_feed(spark, DATA)), paging.decode_pages(spark, DATA),
            paging.retry_attempt_distribution(spark, DATA))
    for df in once:
        plan = plan_of(df)
        assert "EvalPython" not in plan
        assert parses(plan) == 1, parses(plan)
    # deciding where scans stop and emitting their records read each body
    # twice; describing a failed page parses its body once more, error pages only
    assert parses(plan_of(paging.explode_records(spark, DATA))) == 2
    assert parses(plan_of(paging.page_error_report(spark, DATA))) == 2
    # normalizing the records of pages starts from the records parsed out of the pages
    assert parses(plan_of(paging.cross_scan_duplicate_records(spark, DATA))) == 2


def test_store_reports_read_only_needed_columns(spark):
    plan = plan_of(batches.check_unique_key(spark, DATA))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<arrival_seq:bigint,id:string>" in scan
