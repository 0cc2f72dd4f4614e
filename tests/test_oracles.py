"""Queries whose result DuckDB can state independently, compared on the
landed tables and on a small copy with nulls, repeated rows and keys."""

import pytest

from tenderlake.plans import batches, feed, publishing, store_reports
from tests.compare import check_against_duckdb
from tests.conftest import data_root

CASES = [
    (store_reports.awarded_amount_by_state_month, store_reports.AWARDED_AMOUNT_BY_STATE_MONTH_SQL),
    (store_reports.awarded_amount_by_sphere_and_branch, store_reports.AWARDED_AMOUNT_BY_SPHERE_AND_BRANCH_SQL),
    (store_reports.top_suppliers_per_state, store_reports.TOP_SUPPLIERS_PER_STATE_SQL),
    (store_reports.top_agencies_by_awarded_amount, store_reports.TOP_AGENCIES_BY_AWARDED_AMOUNT_SQL),
    (store_reports.monthly_publications_running_total, store_reports.MONTHLY_PUBLICATIONS_RUNNING_TOTAL_SQL),
    (store_reports.proposal_window_days_by_modality, store_reports.PROPOSAL_WINDOW_DAYS_BY_MODALITY_SQL),
    (store_reports.contracts_active_on_date, store_reports.CONTRACTS_ACTIVE_ON_DATE_SQL),
    (store_reports.contract_date_inconsistencies, store_reports.CONTRACT_DATE_INCONSISTENCIES_SQL),
    (store_reports.exact_amount_percentiles_by_modality, store_reports.EXACT_AMOUNT_PERCENTILES_BY_MODALITY_SQL),
    (batches.drop_keyless_rows, batches.DROP_KEYLESS_ROWS_SQL),
    (batches.collapse_duplicate_keys, batches.COLLAPSE_DUPLICATE_KEYS_SQL),
    (batches.check_unique_key, batches.CHECK_UNIQUE_KEY_SQL),
    (batches.replay_batches_into_store, batches.REPLAY_BATCHES_INTO_STORE_SQL),
    (batches.upsert_by_key, batches.UPSERT_BY_KEY_SQL),
    (batches.upsert_change_preview, batches.UPSERT_CHANGE_PREVIEW_SQL),
    (batches.per_batch_load_counters, batches.PER_BATCH_LOAD_COUNTERS_SQL),
    (batches.load_summary, batches.LOAD_SUMMARY_SQL),
    (batches.write_keyed_table, batches.WRITE_KEYED_TABLE_SQL),
    (publishing.publish_dashboard_layer, publishing.PUBLISH_DASHBOARD_LAYER_SQL),
    (feed.filter_date_window, feed.FILTER_DATE_WINDOW_SQL),
    (feed.filter_state, feed.FILTER_STATE_SQL),
    (feed.filter_modality, feed.FILTER_MODALITY_SQL),
    (feed.dedupe_landed_feed, feed.DEDUPE_LANDED_FEED_SQL),
    (feed.late_arrival_report, feed.LATE_ARRIVAL_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql):
    data_dir = f"{data_root()}/{folder}"
    check_against_duckdb(job(spark, data_dir), data_dir, sql)
