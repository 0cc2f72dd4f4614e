"""Page decoding and where each scan stops, on responses built for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.functions.variants import enable_duplicate_keys
from tenderlake.operators import paging as P
from tenderlake.operators.scan_settings import normalize_scan_settings
from tenderlake.plans.paging import scan_paginated_live
from tests.conftest import data_root

T0 = dt.datetime(2024, 1, 1)


def envelope(n: int, **totals) -> str:
    return json.dumps({"data": [{"numeroControlePNCP": f"r{i}"} for i in range(n)], **totals})


def page(scan, number, status=200, body="", attempt=1, transport_error=None, minutes=0):
    return (scan, number, attempt, status, f"https://api.example.test/p?pagina={number}", body, transport_error,
            T0 + dt.timedelta(minutes=number * 10 + attempt + minutes))


ROWS = [
    *[page("total2", p, body=envelope(2, totalPaginas=2)) for p in (1, 2, 3)],
    *[page("cap1", p, body=envelope(2, totalPaginas=3)) for p in (1, 2, 3)],
    page("p2_204", 1, body=envelope(2, totalPaginas=3)), page("p2_204", 2, status=204), page("p2_204", 3, body=envelope(1)),
    page("p2_empty", 1, body=envelope(2, totalPaginas=3)), page("p2_empty", 2, body=envelope(0)),
    page("p2_nodata", 1, body=envelope(2, totalPaginas=3)), page("p2_nodata", 2, body=json.dumps({"totalPaginas": 3})),
    page("text_total", 1, body=envelope(2, totalPaginas="abc")), page("text_total", 2, body=envelope(2)),
    page("text_total", 3, body=envelope(0)),
    page("no_total", 1, body=envelope(2)), page("no_total", 2, body=envelope(2)), page("no_total", 3, body=envelope(0)),
    *[page("zero_then_en", p, body=envelope(1, totalPaginas=0, totalPages=2)) for p in (1, 2, 3)],
    *[page("negative", p, body=envelope(1, totalPaginas=-1)) for p in (1, 2)],
    page("bare", 1, body=json.dumps([{"idContrato": 1}, {"idContrato": 2}])), page("bare", 2, body=envelope(1)),
    page("later_total", 1, body=envelope(1, totalPaginas=2)), page("later_total", 2, body=envelope(1, totalPaginas=5)),
    page("later_total", 3, body=envelope(1)),
    page("error_after_stop", 1, body=envelope(1, totalPaginas=3)), page("error_after_stop", 2, body=envelope(0)),
    page("error_after_stop", 3, status=500, body='{"message": "boom"}'),
    page("fails", 1, body=envelope(1, totalPaginas=3)),
    page("fails", 2, status=500, body='{"mensagem": "erro interno"}', attempt=1),
    page("fails", 2, status=None, body=None, attempt=2, transport_error="timeout"),
    page("null_data", 1, body=envelope(1, totalPaginas=3)), page("null_data", 2, body=json.dumps({"data": None})),
    page("gap", 1, body=envelope(1, totalPaginas=3)), page("gap", 3, body=envelope(1)),
    page("retried", 1, status=503, body="<html>busy</html>", attempt=1),
    page("retried", 1, body=envelope(3, totalPaginas=1), attempt=2),
]
EXPECTED_WALK = {
    "total2": (2, False, False), "cap1": (3, False, False), "p2_204": (1, False, False),
    "p2_empty": (1, False, False), "p2_nodata": (1, False, False), "text_total": (2, False, False),
    "no_total": (2, False, False), "zero_then_en": (2, False, False), "negative": (1, False, False),
    "bare": (1, False, False), "later_total": (2, False, False), "error_after_stop": (1, False, False),
    "fails": (1, True, False), "null_data": (1, True, False), "gap": (1, False, True), "retried": (1, False, False),
}


def responses(spark):
    enable_duplicate_keys(spark)
    schema = ("scan_id string, page int, attempt int, status int, url string, body string, "
              "transport_error string, fetched_at timestamp_ntz")
    df = spark.createDataFrame(ROWS, schema)
    return df.unionByName(df.filter(F.col("page") == 1))  # rows landed twice count once


def test_decode_outcomes(spark):
    decoded = {(r.scan_id, r.page): r for r in P.decode_pages(P.latest_responses(responses(spark))).collect()}
    assert decoded[("p2_204", 2)].outcome == "empty" and decoded[("p2_204", 2)].declared_total == 2
    assert decoded[("p2_nodata", 2)].outcome == "empty"
    assert decoded[("bare", 1)].outcome == "records" and decoded[("bare", 1)].declared_total == 1
    assert decoded[("text_total", 1)].declared_total is None
    assert decoded[("zero_then_en", 1)].declared_total == 2
    assert decoded[("negative", 1)].declared_total == -1
    assert decoded[("null_data", 2)].outcome == "error" and decoded[("null_data", 2)].declared_total is None
    assert decoded[("fails", 2)].outcome == "error" and decoded[("fails", 2)].attempt == 2
    assert decoded[("retried", 1)].outcome == "records" and decoded[("retried", 1)].record_count == 3


def test_where_scans_stop(spark):
    walks = {r.scan_id: (r.last_page, r.failed, r.incomplete)
             for r in P.truncate(P.decode_pages(P.latest_responses(responses(spark)))).collect()}
    assert walks == EXPECTED_WALK


def test_page_cap_bounds_the_walk(spark):
    decoded = P.decode_pages(P.latest_responses(responses(spark)))
    caps = spark.createDataFrame([("cap1", 1), ("gap", 1)], "scan_id string, max_pages int")
    walks = {r.scan_id: (r.last_page, r.failed, r.incomplete) for r in P.truncate(decoded, caps).collect()}
    assert walks["cap1"] == (1, False, False)
    assert walks["gap"] == (1, False, False)
    assert walks["total2"] == (2, False, False)


def test_exploded_records_skip_failed_scans_and_later_pages(spark):
    rows = P.counted_records(P.latest_responses(responses(spark))).collect()
    pages = {(r.scan_id, r.page) for r in rows}
    assert ("fails", 1) not in pages and ("null_data", 1) not in pages and ("gap", 1) not in pages
    assert ("total2", 3) not in pages and ("later_total", 3) not in pages
    assert sorted(r.pos for r in rows if (r.scan_id, r.page) == ("total2", 1)) == [0, 1]
    bare = [json.loads(r.record_json) for r in rows if r.scan_id == "bare"]
    assert sorted(b["idContrato"] for b in bare) == [1, 2]


def test_error_detail(spark):
    df = spark.createDataFrame([
        (500, '{"message": "", "mensagem": "falhou", "detail": "x"}', None),
        (500, '{"code": 7}', None),
        (502, "  <html>bad gateway</html>  ", None),
        (500, "   ", None),
        (None, None, "read timeout"),
        (500, "x" * 600, None),
    ], "status int, body string, transport_error string")
    details = [r.detail for r in P.with_error_detail(df.withColumn("_order", F.monotonically_increasing_id()))
               .orderBy("_order").collect()]
    assert details[:5] == ["falhou", '{"code":7}', "<html>bad gateway</html>", P.NO_DETAIL, "read timeout"]
    assert len(details[5]) == 500
    assert S.RESPONSE_COLUMNS[0] == "scan_id"


def test_health_report_counts_records_of_incomplete_scans(spark, scratch):
    from tenderlake.plans import paging as jobs

    responses(spark).write.parquet(f"{scratch}/api_responses.parquet")
    report = {r.scan_id: r for r in jobs.scan_health_report(spark, scratch).collect()}
    assert report["gap"].outcome == "incomplete" and report["gap"].records == 1
    assert report["fails"].outcome == "failed" and report["fails"].records == 0
    assert report["total2"].records == 4 and report["retried"].restarted is False
    assert report["fails"].attempts == 3 and report["fails"].failed_attempts == 2


def test_requests_of_a_recorded_session_equal_a_page_by_page_fetch(spark):
    """Each scan is also fetched in plain Python, one request after another."""
    folder = f"{data_root()}/sf0.01"
    answers = {(r.scan_id, r.page, r.attempt): r for r in spark.read.parquet(f"{folder}/recorded_exchanges.parquet").collect()}
    scans = normalize_scan_settings(spark.read.parquet(f"{folder}/recorded_scans.parquet")).where("valid").collect()

    def judge(answer, page):
        """Whether to go on, to try again, and the declared total."""
        if answer is None or answer.status is None or answer.status >= 400:
            return "error", True, None
        if answer.status == 204:
            return "empty", False, page
        try:
            body = json.loads(answer.body)
        except (TypeError, ValueError):
            return "error", True, None
        if isinstance(body, list):
            return ("records" if body else "empty"), False, page
        if not isinstance(body, dict):
            return "error", True, None
        if not isinstance(body.get("data", []), list):
            return "error", False, None
        total = body.get("totalPaginas") or body.get("totalPages")
        return ("records" if body.get("data") else "empty"), False, None if total is None else int(total)

    expected = []
    for scan in scans:
        page, last = 1, None
        while True:
            for attempt in range(1, scan.max_retries + 1):
                answer = answers.get((scan.scan_id, page, attempt))
                outcome, again, total = judge(answer, page)
                again = again and attempt < scan.max_retries
                slow = 2 if answer and (answer.transport_error or "").startswith("timeout") else 1
                expected.append((scan.scan_id, page, attempt, answer and answer.status, answer and answer.body, slow * attempt if again else 0))
                if not again:
                    break
            if page == 1 and total is not None:
                last = max(total, 1)
            if outcome != "records" or page in (scan.max_pages, last):
                break
            page += 1
    found = [(r.scan_id, r.page, r.attempt, r.status, r.body, r.wait_seconds) for r in scan_paginated_live(spark, folder).collect()]
    assert len(expected) > 100 and sorted(found, key=str) == sorted(expected, key=str)
