"""Whole jobs on small tables written for the test, with results worked out by hand."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tenderlake.functions.strings import fold_name
from tenderlake.functions.variants import parse
from tenderlake.plans import feed, loads, paging, store_reports

WHEN = dt.datetime(2024, 5, 1, 6)
SCAN = "scan_id string, requested_at timestamp_ntz, date_initial string, date_final string, uf_filter string, modality_code string, page_size int, max_pages int, max_retries int"
RESPONSE = "scan_id string, page int, attempt int, status int, url string, body string, transport_error string, fetched_at timestamp_ntz"


def tables(spark, folder, scans, responses, store=()):
    """The landed tables of a few scans; ``responses`` are (scan, page, status, body)."""
    from tenderlake import schema as S

    spark.createDataFrame(scans, SCAN).write.parquet(f"{folder}/scan_requests.parquet")
    landed = [(s, p, 1, status, f"u/{s}/{p}", body, None, WHEN) for s, p, status, body in responses]
    spark.createDataFrame(landed, RESPONSE).write.parquet(f"{folder}/api_responses.parquet")
    held = [tuple(row.get(f.name) for f in S.STORE_SCHEMA.fields) for row in store]
    spark.createDataFrame(held, S.STORE_SCHEMA).write.parquet(f"{folder}/contracts_store.parquet")


def page(records, total=None):
    return json.dumps({"data": records} | ({"totalPaginas": total} if total else {}))


def test_scans_load_in_request_order_and_count_what_they_received(spark, scratch):
    scans = [("b", WHEN + dt.timedelta(days=1), None, None, None, None, None, None, None), ("a", WHEN, "20240401", None, "sp", " 6 ", 5, None, 2),
             ("bad", WHEN, "01/04/2024", None, None, None, None, None, None), ("cut", WHEN, None, None, None, None, None, None, None)]
    responses = [("a", 1, 200, page([{"id": "n1", "objeto": "x"}, {"id": "  "}, {"id": "old", "objeto": "new"}], 2)),
                 ("a", 2, 200, page([{"id": "n1", "objeto": "x"}, {"objeto": "no id"}])),
                 ("b", 1, 200, page([{"id": "n1", "objeto": "y"}], 1)), ("bad", 1, 200, page([{"id": "never"}], 1)),
                 ("cut", 1, 200, page([{"id": "lost"}], 2)), ("cut", 2, 500, "down")]
    tables(spark, scratch, scans, responses, [{"id": "old", "objeto": "was", "notes": "kept"}])
    counters = {r.scan_id: tuple(r)[1:] for r in loads.load_counters_by_scan(spark, scratch).collect()}
    assert counters == {"a": (WHEN, 4, 3, 1, 1, 2), "b": (WHEN + dt.timedelta(days=1), 1, 1, 0, 1, 1)}
    table = {r.id: (r.objeto, r.notes) for r in loads.extract_transform_load_run(spark, scratch).collect()}
    assert table == {"old": ("new", "kept"), "n1": ("y", None)}


def test_settings_are_normalized_or_flagged(spark, scratch):
    scans = [("ok", WHEN, "2024-02-29", "", " al ", " 0 ", None, None, None), ("date", WHEN, "20230229", None, None, None, 10, 1, 1),
             ("state", WHEN, None, None, "sao", None, 10, 1, 1), ("size", WHEN, None, None, None, "x", 51, 0, 11)]
    spark.createDataFrame(scans, SCAN).write.parquet(f"{scratch}/scan_requests.parquet")
    found = {r.scan_id: tuple(r)[1:] for r in paging.normalize_scan_settings(spark, scratch).collect()}
    day = dt.date(2024, 4, 30)
    assert found == {"ok": (dt.date(2024, 2, 29), day, "AL", 0, 10, None, 1, True), "date": (None, day, None, None, 10, 1, 1, False),
                     "state": (day, day, None, None, 10, 1, 1, False), "size": (day, day, None, None, None, None, None, False)}


def test_uncovered_days_become_windows(spark, scratch):
    scans = [("done", WHEN, "20240105", "20240107", None, None, None, None, None), ("state", WHEN, "20240101", "20240131", "SP", None, None, None, None),
             ("early", dt.datetime(2024, 1, 10, 3), "20240109", "20240120", None, None, None, None, None),
             ("short", WHEN, "20240112", "20240112", None, None, None, 1, None), ("empty", WHEN, "20240114", "20240114", None, None, None, None, None)]
    responses = [(s, 1, 200, page([{"id": "a"}], 1)) for s in ("done", "state", "early")]
    responses += [("short", p, 200, page([{"id": "a"}], 2)) for p in (1, 2)] + [("empty", 1, 204, None)]
    tables(spark, scratch, scans, responses)
    found = sorted((r.date_initial.day, r.date_final.day, r.days) for r in paging.plan_catch_up_windows(spark, scratch, "2024-01-03", "2024-01-16").collect())
    assert found == [(3, 4, 2), (8, 8, 1), (10, 13, 4), (15, 16, 2)]


def test_reasons_per_batch_count_each_record_once(spark, scratch):
    raw = [(1, "s1", '{"objeto": "no id"}'), (1, "s1", '{"objeto": "no id"}'), (2, "s1", '{"id": "", "ano_compra": "x"}'), (3, "s2", "{}}"), (4, "s2", '{"id": 5}'),
           (5, "s3", '{"id": 5, "ano_compra": "?"}'), (6, "s3", '{"id": 6}'), (7, "s3", '{"id": "5"}'), (8, "s3", '{"id": 5, "ano_compra": "?"}'), (9, "s3", '{"id": 5}'.replace("5", "9"))]
    rows = [(n, s, 1, 0, WHEN.date(), "SP", 6, text, WHEN) for n, s, text in raw]
    spark.createDataFrame(rows, "record_seq long, scan_id string, page int, pos int, pub_date date, uf string, modality_code int,"
                                " raw_json string, landed_at timestamp_ntz").write.parquet(f"{scratch}/feed_records.parquet")
    found = sorted(map(tuple, feed.quarantine_by_reason_and_scan(spark, scratch).collect()))
    assert found == [("s1", "ano_compra", 1), ("s1", "id", 2), ("s2", "record", 1), ("s3", "ano_compra", 2)]
    follow_up = {r.record_seq: tuple(r)[2:] for r in feed.quarantine_follow_up(spark, scratch).collect()}
    assert follow_up == {1: (None, None, "unidentified"), 2: (None, None, "unidentified"), 3: (None, None, "unidentified"),
                         5: ("5", 7, "resolved"), 8: ("5", None, "open")}
    assert [r.record_seq for r in feed.malformed_json_records(spark, scratch).collect()] == [3]


def test_an_empty_table_is_exported(spark, scratch):
    tables(spark, scratch, [], [])
    exported = store_reports.export_store_by_publication_month(spark, scratch)
    assert exported.count() == 0 and exported.columns[-2:] == ["pub_year", "pub_month"]


def test_attempts_of_a_recorded_session_are_landed(spark, scratch):
    scans = [("a", WHEN, None, None, None, None, None, None, 2)]
    spark.createDataFrame(scans, SCAN).write.parquet(f"{scratch}/recorded_scans.parquet")
    answers = [("a", 1, 1, 500, "u", "down", None, WHEN), ("a", 1, 2, 200, "u", page([{"id": "x"}], 1), None, WHEN), ("a", 2, 1, 200, "u", "", None, WHEN)]
    spark.createDataFrame(answers, RESPONSE).write.parquet(f"{scratch}/recorded_exchanges.parquet")
    found = sorted((r.page, r.attempt, r.status) for r in paging.scan_paginated_live(spark, scratch, f"{scratch}/landed").collect())
    assert found == [(1, 1, 500), (1, 2, 200)] and spark.read.parquet(f"{scratch}/landed").count() == 2


def test_page_counts_add_up(spark, scratch):
    tables(spark, scratch, [], [("a", 1, 200, page([{"id": "1"}, {"id": "2"}], 2)), ("a", 2, 200, page([{}])), ("a", 3, 200, page([{}])),
                                ("b", 1, 200, page([{"id": "1"}], 1)), ("bad", 1, 200, page([{}], 2)), ("bad", 2, 500, "down")])
    found = {tuple(r) for r in paging.extraction_summary(spark, scratch).collect()}
    assert found == {("a", 1, 2), ("a", 2, 1), ("a", None, 3), ("b", 1, 1), ("b", None, 1), (None, None, 4)}


def test_text_after_a_value_and_letters_with_any_accent(spark):
    texts = ['{"id":"a"}', '{"id":"a"} x', '{"id":"a"},"end of value"', '"end of value"', "{}, {}"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in found] == [True, False, False, True, False]
    assert spark.createDataFrame([("Pregẽo-ELETRÔNICO  Ũm ",)], "t string").select(fold_name(F.col("t"))).first()[0] == "pregeo eletronico um"
