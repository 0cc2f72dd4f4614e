"""Page decoding and page walks agree with a page-by-page Python walk on
every landed response, in the landed tables and in the small copy."""

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tenderlake.plans import paging
from tests import brute_force as B
from tests.conftest import data_root


def truthy(v):
    return v not in (None, 0, False, "", [], {}) and v is not B.MISSING


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, Decimal):
        return int(v)
    if isinstance(v, str) and B.NUMBER.match(v.strip()) and "." not in v and "e" not in v.lower():
        return int(v.strip())
    return None


def decode(row):
    status, body, page = row["status"], row["body"], row["page"]
    if status is None or status >= 400:
        return "error", 0, None
    if status == 204:
        return "empty", 0, page
    value = B.parse(body or "")
    if value is B.MISSING or not isinstance(value, (list, dict)):
        return "error", 0, None
    if isinstance(value, list):
        return ("records" if value else "empty"), len(value), page
    if "data" in value and not isinstance(value["data"], list):
        return "error", 0, None
    data = value.get("data", [])
    first = value.get("totalPaginas", B.MISSING)
    total = as_int(first) if truthy(first) else as_int(value.get("totalPages"))
    return ("records" if data else "empty"), len(data), total


def expected(data_dir):
    rows = pq.read_table(f"{data_dir}/api_responses.parquet").to_pylist()
    latest = {}
    for r in rows:
        k = (r["scan_id"], r["page"])
        if k not in latest or (r["fetched_at"], r["attempt"]) > (latest[k]["fetched_at"], latest[k]["attempt"]):
            latest[k] = r
    decoded = {k: decode(r) for k, r in latest.items()}
    walks = {}
    for scan in {k[0] for k in latest}:
        first = decoded.get((scan, 1))
        bound = max(first[2], 1) if first and first[0] != "error" and first[2] is not None else None
        page, last, failed, incomplete = 1, 0, False, False
        while True:
            got = decoded.get((scan, page))
            if got is None:
                incomplete = True
                break
            if got[0] == "error":
                failed = True
                break
            if got[0] == "empty":
                break
            last = page
            if bound is not None and page == bound:
                break
            page += 1
        walks[scan] = (last, failed, incomplete)
    return decoded, walks, latest


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pages_and_walks_match(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    decoded, walks, latest = expected(data_dir)
    got = {(r.scan_id, r.page): (r.outcome, r.record_count, r.declared_total)
           for r in paging.decode_pages(spark, data_dir).collect()}
    assert got == decoded
    got_walks = {r.scan_id: (r.last_page, r.failed, r.incomplete)
                 for r in paging.truncate_at_last_page(spark, data_dir).collect()}
    assert got_walks == walks
    keys = sorted((r.scan_id, r.page, r.pos) for r in paging.explode_records(spark, data_dir).collect())
    want = []
    for scan, (last, failed, incomplete) in walks.items():
        if failed or incomplete:
            continue
        for page in range(1, last + 1):
            want += [(scan, page, pos) for pos in range(decoded[(scan, page)][1])]
    assert keys == sorted(want)
    records = {(r.scan_id, r.page, r.pos): r.record_json for r in paging.explode_records(spark, data_dir).collect()}
    for (scan, page, pos), text in list(records.items())[:200]:
        body = B.parse(latest[(scan, page)]["body"])
        items = body if isinstance(body, list) else body["data"]
        assert json.loads(text, parse_float=Decimal) == items[pos]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_normalize_alike_from_parsed_pages_and_from_text(spark, folder):
    from tenderlake import schema as S
    from tenderlake.operators import normalize as N

    data_dir = f"{data_root()}/{folder}"
    cols = ["scan_id", "page", "pos", *S.FIELD_NAMES, "errors"]
    from_parsed = paging.normalized_response_records(spark, data_dir).select(*cols)
    from_text = N.normalize(paging.explode_records(spark, data_dir), text_col="record_json").select(*cols)
    assert sorted(map(tuple, from_parsed.collect()), key=str) == sorted(map(tuple, from_text.collect()), key=str)
