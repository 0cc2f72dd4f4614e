"""Jobs over the feed and the contract table, on small tables written for the test."""

import datetime as dt
import json

import pytest

from tenderlake import schema as S
from tenderlake.plans import feed, loads, paging, store_reports
from tests.test_loads_and_scans import WHEN, page, tables

FEED = "record_seq long, scan_id string, page int, pos int, pub_date date, uf string, modality_code int, raw_json string, landed_at timestamp_ntz"


def land(spark, folder, records):
    """``records`` are (publication date, state, method code, record)."""
    rows = [(n, "s", 1, n, day, uf, code, r if isinstance(r, str) else json.dumps(r), WHEN + dt.timedelta(minutes=n)) for n, (day, uf, code, r) in enumerate(records)]
    spark.createDataFrame([*rows, rows[0]], FEED).write.parquet(f"{folder}/feed_records.parquet")
    spark.createDataFrame([(6, "Pregão Eletrônico"), (8, "Dispensa")], "modality_code int, modality_name string").write.parquet(f"{folder}/modalities.parquet")


def store(spark, folder, rows):
    spark.createDataFrame([tuple(r.get(f.name) for f in S.STORE_SCHEMA.fields) for r in rows], S.STORE_SCHEMA).write.parquet(f"{folder}/contracts_store.parquet")


def test_rejected_records_are_set_aside_with_reasons(spark, scratch):
    day = WHEN.date()
    land(spark, scratch, [(day, None, None, {"objeto": "x"}), (day, None, None, {"id": "a"}), (day, None, None, "[1]"), (day, None, None, {"id": "", "valorTotalHomologado": "n/d"})])
    found = {r.record_seq: r.errors for r in feed.quarantine_rejected_records(spark, scratch, f"{scratch}/quarantine").collect()}
    assert found == {0: ["id"], 2: ["record"], 3: ["id", "valor_total_homologado"]}
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 3


def test_blank_text_becomes_null_and_other_text_is_stripped(spark, scratch):
    land(spark, scratch, [(WHEN.date(), None, None, {"id": 1, "objeto": "  two words\t", "statusContrato": " \n", "numeroAviso": 12, "orgaoEntidade": {"poderId": " E "}}),
                          (WHEN.date(), None, None, "[]")])
    rows = feed.clean_blank_text(spark, scratch).collect()
    assert [r.record_seq for r in rows] == [0]
    assert {k: v for k, v in rows[0].asDict().items() if v is not None} == {"record_seq": 0, "objeto": "two words", "numero_aviso": "12", "poder_id": "E"}


def test_filter_attributes_that_disagree_are_listed(spark, scratch):
    def record(uf, method):
        return {"id": "a", "unidadeOrgao": {"ufSigla": uf}, "modalidadeNome": method}

    day = WHEN.date()
    land(spark, scratch, [(day, "SP", 6, record("sp", "PREGAO-ELETRONICO")), (day, "SP", 8, record("RJ", "pregão eletrônico")), (day, None, 6, record("RJ", "Dispensa")),
                          (day, "SP", None, record("SP", "Other")), (day, "AL", 6, record("SP", None))])
    found = sorted((r.record_seq, r.name_code, r.mismatches) for r in feed.filter_attribute_mismatch(spark, scratch).collect())
    assert found == [(1, 6, ["uf", "modality"]), (2, 8, ["modality"]), (4, None, ["uf"])]


def test_a_feed_window_is_loaded_into_the_table(spark, scratch):
    land(spark, scratch, [(dt.date(2024, 3, 1), "SP", 6, {"id": "a", "objeto": "first"}), (dt.date(2024, 3, 31), "SP", 6, {"id": "a", "objeto": "last"}),
                          (dt.date(2024, 4, 1), "SP", 6, {"id": "a", "objeto": "later"}), (dt.date(2024, 3, 9), "SP", 6, {"id": " "}), (dt.date(2024, 3, 9), "SP", 6, {"id": "b", "ano_compra": "?"})])
    store(spark, scratch, [{"id": "a", "poder_id": "E", "notes": "kept"}, {"id": "z"}])
    found = {r.id: (r.objeto, r.poder_id, r.notes) for r in loads.load_feed_window_into_store(spark, scratch).collect()}
    assert found == {"a": ("last", None, "kept"), "z": (None, None, None)}


def test_records_of_responses_are_normalized_with_their_place(spark, scratch):
    tables(spark, scratch, [], [("a", 1, 200, page([{"id": " x ", "anoCompra": "2024"}, {"objeto": "no id"}], 2)), ("a", 2, 200, page([{"id": "x"}]))])
    found = sorted((r.page, r.pos, r.id, r.ano_compra) for r in paging.normalize_response_records(spark, scratch, f"{scratch}/quarantine").collect())
    assert found == [(1, 0, "x", 2024), (2, 0, "x", None)]
    rejected = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r.page, r.pos, json.loads(r.record_json), r.errors) for r in rejected] == [(1, 1, {"objeto": "no id"}, ["id"])]


def test_approximate_reports_stay_within_their_error(spark, scratch):
    month = dt.datetime(2024, 5, 3)
    store(spark, scratch, [{"id": str(i), "valor_total_homologado": float(i), "modalidade_licitacao": "A" if i % 4 else "B", "uf_contratada": "SP" if i % 3 else "RJ",
                            "cnpj_contratada": str(i % 700), "cnpj_orgao_entidade": str(i % 90), "data_publicacao": month if i % 2 else None} for i in range(3000)])
    amounts = {r.modalidade_licitacao: r for r in store_reports.approx_amount_percentiles_by_modality(spark, scratch).collect()}
    assert {k: r.awarded for k, r in amounts.items()} == {"A": 2250, "B": 750}
    assert (amounts["A"].p50, amounts["A"].p90, amounts["B"].p99) == (pytest.approx(1500, abs=5), pytest.approx(2700, abs=5), pytest.approx(2970, abs=5))
    suppliers = {r.uf: r.suppliers for r in store_reports.approx_distinct_suppliers_by_state(spark, scratch).collect()}
    assert suppliers == {"SP": pytest.approx(700, rel=0.04), "RJ": pytest.approx(700, rel=0.04)}
    assert [tuple(r) for r in store_reports.approx_distinct_agencies_by_month(spark, scratch).collect()] == [(dt.date(2024, 5, 1), pytest.approx(45, rel=0.04))]
