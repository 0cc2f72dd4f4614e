"""Failed runs, repeated runs, restored values and the search index, on small tables
whose results are worked out by hand or in plain Python."""

import datetime as dt
import math
import re
import unicodedata
from collections import Counter

import pytest

from tenderlake import schema as S
from tenderlake.plans import batches, monitoring, repairs, search_index
from tests.conftest import data_root
from tests.test_loads_and_scans import RESPONSE, SCAN, WHEN, page, tables


def test_failed_runs_name_stage_page_and_cause(spark, scratch):
    def scan(name, hours, **settings):
        order = ("date_initial", "date_final", "uf_filter", "modality_code", "page_size", "max_pages", "max_retries")
        return (name, WHEN + dt.timedelta(hours=hours), *(settings.get(k) for k in order))

    scans = [scan("a", 0, max_pages=0, date_final="x"), scan("b", 1), scan("ok", 2), scan("c", 3), scan("d", 30), scan("e", 31), scan("ok2", 60), scan("f", 61)]
    responses = [("ok", 1, 204, None), ("c", 1, 200, page([{}], 2)), ("c", 2, 500, '{"message": "down"}'), ("d", 1, 200, page([{}], 3)), ("d", 3, 200, page([{}])),
                 ("ok2", 1, 200, page([{}], 1)), ("f", 2, 200, page([{}]))]
    tables(spark, scratch, scans, responses)
    found = {r.scan_id: tuple(r)[2:] for r in monitoring.monitor_failed_runs(spark, scratch).collect()}
    assert found == {"a": ("settings", ["date_final", "max_pages"], None, None, 1), "b": ("start", [], None, None, 2), "c": ("extract", [], 2, "down", 1),
                     "d": ("extract", [], 2, None, 2), "e": ("start", [], None, None, 3), "f": ("extract", [], 1, None, 1)}


def test_repeated_scans_show_what_changed(spark, scratch):
    query = ("20240101", "20240131", "sp", "6", 10, None, 1)
    scans = [("late", WHEN + dt.timedelta(days=2), *query), ("first", WHEN, *query), ("cut", WHEN + dt.timedelta(days=1), *query), ("other", WHEN, "20240101", "20240131", None, "6", 10, None, 1)]
    spark.createDataFrame(scans, SCAN).write.parquet(f"{scratch}/recorded_scans.parquet")
    bad = {"id": "r", "ano_compra": "?"}
    pages = [("first", 1, page([{"id": "same"}, {"id": "gone"}, {"id": "new"}, {"id": "r"}], 2)), ("first", 2, page([{"id": "new", "objeto": "x", "poder_id": "E"}])),
             ("late", 1, page([{"id": "same"}, {"id": "new", "objeto": "y"}, {"id": "added"}, {"id": ""}, bad], 1)), ("cut", 1, page([{"id": "z"}], 2)), ("other", 1, page([{"id": "z"}], 1))]
    spark.createDataFrame([(s, p, 1, 200, "u", body, None, WHEN) for s, p, body in pages], RESPONSE).write.parquet(f"{scratch}/recorded_exchanges.parquet")
    found = sorted(tuple(r) for r in monitoring.compare_repeated_scans(spark, scratch).collect())
    assert found == [("late", "first", "added", "added", []), ("late", "first", "gone", "missing", []), ("late", "first", "new", "changed", ["objeto", "poder_id"])]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restored_values_are_the_latest_known(spark, folder, scratch):
    data_dir = f"{data_root()}/{folder}"
    expected = {r.id: (r.asDict(), set()) for r in batches.read_store(spark, data_dir).collect()}
    for op in sorted((r for r in batches.read_batches(spark, data_dir).collect() if r.id), key=lambda r: tuple(r[c] for c in batches.ORDER)):
        row, absent = expected.setdefault(op.id, (dict.fromkeys(S.STORE_COLUMNS) | {"id": op.id}, set()))
        absent.clear()
        for f in S.VALUE_FIELDS:
            if op[f] is None:
                absent.add(f)
            else:
                row[f] = op[f]
    found = {r.id: r.asDict() for r in repairs.restore_overwritten_values(spark, data_dir, scratch).collect()}
    assert {i: repr({**row, "restored_fields": [f for f in S.VALUE_FIELDS if f in absent and row[f] is not None]}) for i, (row, absent) in expected.items()} == {
        i: repr(row) for i, row in found.items()}


def test_index_weighs_every_word_and_finds_the_best_match(spark, scratch):
    texts = {"1": "Aquisição de CANETAS, canetas azuis", "2": "aquisição de papel A4 " + "de " * 30, "3": None, "4": "--", "5": "Йод и Йод"}
    spark.createDataFrame([tuple({"id": i, "objeto": t}.get(f.name) for f in S.STORE_SCHEMA.fields) for i, t in texts.items()], S.STORE_SCHEMA).write.parquet(
        f"{scratch}/contracts_store.parquet")
    words = {i: re.findall(r"[^\W_]+", "".join(c for c in unicodedata.normalize("NFD", t or "") if unicodedata.category(c) != "Mn").lower()) for i, t in texts.items()}
    words = {i: w for i, w in words.items() if w}
    mean, holders = sum(map(len, words.values())) / len(words), Counter(w for held in words.values() for w in set(held))
    expected = {(w, i): (f, math.log(1 + (len(words) - holders[w] + 0.5) / (holders[w] + 0.5)) * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(held) / mean)))
                for i, held in words.items() for w, f in Counter(held).items()}
    index = search_index.build_contract_search_index(spark, scratch, f"{scratch}/index")
    found = {(r.word, r.id): (r.occurrences, r.weight) for r in index.collect()}
    assert found.keys() == expected.keys() and all(found[k] == pytest.approx(expected[k]) for k in found)
    assert [r.id for r in search_index.search(index, "Canetas AQUISIÇÃO").collect()] == ["1", "2"]
    assert [r.id for r in search_index.search(index, "йод").collect()] == ["5"]
