"""The paged API source, with answers that the test puts into files."""

import json
import os
import subprocess
import sys

import pytest

from tenderlake.operators import paging as P
from tests.landed_pages import register


def land(root, scan, page, *attempts):
    folder = f"{root}/scan_id={scan}/page={page}"
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/part-0.json", "w", encoding="utf-8") as out:
        for status, body, error in attempts:
            out.write(json.dumps({"status": status, "body": body, "transport_error": error}) + "\n")


def envelope(n, **totals):
    # made-up records for the test
    return json.dumps({"data": [{"numeroControlePNCP": f"x{i}"} for i in range(n)], **totals})


def read(spark, root, scans, **options):
    register(spark)
    reader = (spark.read.format("landed_pages").option("root", root)
              .option("base_url", "https://api.example.test").option("backoff_unit", "0")
              .option("pages_per_task", "2").option("scans", json.dumps(scans)))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def test_parallel_pages_retries_and_walk(spark, scratch):
    land(scratch, "a", 1, (200, envelope(2, totalPaginas=5), None))
    land(scratch, "a", 2, (503, "busy", None), (200, envelope(2), None))
    for p in (3, 4, 5):
        land(scratch, "a", p, (200, envelope(1), None))
    land(scratch, "b", 1, (200, envelope(2), None))          # no total: walked serially
    land(scratch, "b", 2, (200, envelope(1), None))
    land(scratch, "b", 3, (200, envelope(0), None))
    land(scratch, "b", 4, (200, envelope(9), None))          # after the empty page: never fetched
    scans = [{"scan_id": "a", "date_initial": "20240101", "date_final": "2024-01-31", "uf": " al ",
              "modality_code": "6", "max_retries": 2},
             {"scan_id": "b", "date_initial": "20240101", "date_final": "20240102"}]
    df = read(spark, scratch, scans)
    assert df.rdd.getNumPartitions() >= 3
    rows = df.collect()
    pages_a = sorted((r.page, r.attempt, r.status) for r in rows if r.scan_id == "a")
    assert pages_a == [(1, 1, 200), (2, 1, 503), (2, 2, 200), (3, 1, 200), (4, 1, 200), (5, 1, 200)]
    assert sorted(r.page for r in rows if r.scan_id == "b") == [1, 2, 3]
    url = next(r.url for r in rows if r.scan_id == "a")
    assert "pagina=1" in url and "uf=AL" in url and "codigoModalidadeContratacao=6" in url
    assert "dataInicial=20240101" in url and "dataFinal=20240131" in url
    decoded = P.decode_pages(P.latest_responses(df))
    walks = {r.scan_id: (r.last_page, r.failed, r.incomplete) for r in P.truncate(decoded).collect()}
    assert walks == {"a": (5, False, False), "b": (2, False, False)}


def test_exhausted_retries_and_page_cap(spark, scratch):
    land(scratch, "c", 1, (200, envelope(1, totalPaginas=4), None))
    land(scratch, "c", 2, (500, '{"message": "erro"}', None))
    land(scratch, "d", 1, (200, envelope(1, totalPaginas=9), None))
    land(scratch, "d", 2, (200, envelope(1), None))
    scans = [{"scan_id": "c", "date_initial": "20240101", "date_final": "20240101", "max_retries": 3},
             {"scan_id": "d", "date_initial": "20240101", "date_final": "20240101", "max_pages": 2}]
    rows = read(spark, scratch, scans).collect()
    assert sorted((r.page, r.attempt) for r in rows if r.scan_id == "c" and r.page == 2) == [(2, 1), (2, 2), (2, 3)]
    assert sorted({r.page for r in rows if r.scan_id == "d"}) == [1, 2]


def test_a_scan_goes_on_when_page_1_answers_late(spark, scratch):
    land(scratch, "e", 1, (503, "busy", None), (200, "null", None), (200, envelope(1, totalPaginas=4), None))
    land(scratch, "f", 1, (None, None, "timeout: 30 s"), (200, envelope(1), None))
    for page in (2, 3, 4):
        land(scratch, "e", page, (200, envelope(1), None))
        land(scratch, "f", page, (200, envelope(page % 4), None))
    scans = [{"scan_id": s, "date_initial": "20240101", "date_final": "20240101", "max_retries": 3} for s in ("e", "f")]
    rows = read(spark, scratch, scans).collect()
    later = [(p, 1, 200) for p in (2, 3, 4)]
    assert sorted((r.page, r.attempt, r.status) for r in rows if r.scan_id == "e") == [(1, 1, 503), (1, 2, 200), (1, 3, 200), *later]
    assert [(r.page, r.attempt, r.status) for r in sorted(rows, key=lambda r: (r.page, r.attempt)) if r.scan_id == "f"] == [(1, 1, None), (1, 2, 200), *later]


def test_workers_need_not_have_the_package(scratch):
    """A program started elsewhere, with the package only on its own path."""
    land(scratch, "a", 1, (200, envelope(2, totalPaginas=1), None))
    program = f"""
import sys
sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
from tenderlake.session import build_session
from tests.landed_pages import register
spark = build_session("local[1]", 1)
register(spark)
pages = spark.read.format("landed_pages").option("root", {scratch!r}).option("scan_id", "a").load()
print("pages:", pages.count())
"""
    env = {k: v for k, v in os.environ.items() if k not in ("PYTHONPATH", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    done = subprocess.run([sys.executable, "-c", program], cwd=scratch, env=env, capture_output=True, text=True, timeout=300)
    assert "pages: 1" in done.stdout, done.stderr[-2000:]


def test_the_source_itself_asks_only_the_server(spark, scratch):
    land(scratch, "a", 1, (200, envelope(2, totalPaginas=1), None))
    register(spark)
    reader = spark.read.format("procurement_pages").option("transport", "files").option("root", scratch).option("scan_id", "a")
    with pytest.raises(Exception, match="unknown url type"):  # no base_url: there is no server to ask
        reader.load().collect()
