"""Jobs over small landed tables written for the test, with expected rows worked out by hand."""

import datetime as dt
import json

from tenderlake.plans import feed, paging, store_reports
from tests.test_loads_and_scans import WHEN, page, tables


def land_feed(spark, folder, records):
    rows = [(n, "s", 1, n, WHEN.date(), "SP", 6, r if isinstance(r, str) else json.dumps(r), WHEN) for n, r in enumerate(records)]
    spark.createDataFrame(rows + rows[:1], "record_seq long, scan_id string, page int, pos int, pub_date date, uf string, modality_code int,"
                                           " raw_json string, landed_at timestamp_ntz").write.parquet(f"{folder}/feed_records.parquet")


def filled(row):
    return {k: v for k, v in row.asDict().items() if v is not None and k != "record_seq"}


def test_nested_fields_are_lifted_as_json_text(spark, scratch):
    land_feed(spark, scratch, [
        {"orgaoEntidade": {"cnpj": 12, "poderId": "L"}, "unidadeOrgao": {"ufSigla": " rj", "codigoUnidade": [1, 2]}},
        {"poder_id": None, "esfera_id": "F", "orgaoEntidade": {"poderId": "E", "esferaId": "M"}, "unidadeOrgao": "text"}, "[1]"])
    found = {r.record_seq: filled(r) for r in feed.flatten_nested(spark, scratch).collect()}
    assert found == {0: {"cnpj_orgao_entidade": "12", "poder_id": '"L"', "uf_unidade_orgao": '" rj"', "codigo_unidade_orgao": "[1,2]"},
                     1: {"esfera_id": '"F"'}}


def test_first_present_alias_wins_even_if_null(spark, scratch):
    land_feed(spark, scratch, [
        {"id": "c", "numeroControlePNCP": "b", "idContrato": None, "objeto_compra": 1, "objetoCompra": "o"},
        {"id": "c", "numeroControlePNCP": "b", "modalidadeNome": "m", "modalidade_licitacao": "x", "situacaoCompraNome": "s", "statuscontrato": "t"},
        {"ano_compra": 5, "anoCompra": "7", "dataPublicacaoPncp": "d", "data_publicacao": "e", "numeroCompra": 9, "numero_aviso": 8}])
    found = {r.record_seq: filled(r) for r in feed.resolve_aliases(spark, scratch).collect()}
    assert found == {0: {"numero_controle_pncp": '"b"', "objeto": '"o"'},
                     1: {"id": '"b"', "numero_controle_pncp": '"b"', "modalidade_licitacao": '"m"', "status_contrato": '"s"'},
                     2: {"ano_compra": '"7"', "data_publicacao": '"d"', "numero_aviso": "9"}}


def test_reasons_and_agencies_count_each_record_once(spark, scratch):
    agency = {"orgaoEntidade": {"cnpj": "11.111"}}
    land_feed(spark, scratch, [{"id": "a"} | agency, {"id": "b"} | agency, {"id": "c", "cnpj_orgao_entidade": "2"}, {"ano_compra": "x"} | agency, "null"])
    assert sorted(map(tuple, feed.rejection_reason_counts(spark, scratch).collect())) == [("ano_compra", 1), ("id", 1), ("record", 1)]
    assert [tuple(r) for r in feed.heavy_hitter_agencies(spark, scratch, share=0.5).collect()] == [("11111", 2)]


def test_cleaning_jobs_report_what_they_reject(spark, scratch):
    land_feed(spark, scratch, [
        {"idContrato": " 7 ", "cnpjContratada": "9-8", "ufContratada": " ac", "valorTotalHomologado": "R$ 2.000,5", "anoCompra": "2020", "dataFimVigencia": "2020-02-29"},
        {"id": "", "cnpj_contratada": "x", "uf_unidade_orgao": 3, "valorTotalHomologado": "1.2.3", "anoCompra": 20.5,
         "dataInicioVigencia": "", "dataPublicacao": "soon"}, "{}}"])

    def rows(job):
        return [tuple(r)[1:] for r in sorted(job(spark, scratch).collect(), key=lambda r: r.record_seq)]

    assert rows(feed.clean_ids) == [("7", True), (None, False)]
    assert rows(feed.clean_tax_ids) == [("98", None), (None, None)]
    assert rows(feed.clean_state_codes) == [("AC", None), (None, "3")]
    assert rows(feed.clean_amounts) == [(2000.5, True), (None, False)]
    assert rows(feed.coerce_integers) == [(2020, True), (None, False)]
    assert rows(feed.coerce_timestamps) == [(None, None, dt.datetime(2020, 2, 29), None, None, []),
                                            (None, None, None, None, None, ["data_publicacao", "data_inicio_vigencia"])]


def test_names_dialects_and_amount_texts(spark, scratch):
    spark.createDataFrame([(6, "Pregão - Eletrônico"), (9, "Inexigibilidade")], "modality_code int, modality_name string").write.parquet(
        f"{scratch}/modalities.parquet")
    land_feed(spark, scratch, [
        {"id": "a", "modalidadeNome": "PREGAO  ELETRONICO", "valorTotalHomologado": "R$ 1.234"},
        {"idContrato": "b", "modalidadeNome": "Prega\u0303o eletro\u0302nico", "valorTotalHomologado": "1,234.5"},
        {"numeroControlePNCP": "c", "modalidadeNome": "Leilão", "valorTotalHomologado": "1.234,5"}, {"x": 1}, "7"])
    codes = {r.modalidade_licitacao: (r.modality_code, r.records) for r in feed.modality_name_to_code(spark, scratch).collect()}
    assert codes == {"PREGAO  ELETRONICO": (6, 1), "Prega\u0303o eletro\u0302nico": (6, 1), "Leilão": (None, 1)}
    mix = {r.dialect: (r.month, r.records) for r in feed.dialect_mix_by_month(spark, scratch).collect()}
    assert mix == {d: (dt.date(2024, 5, 1), 1) for d in ("normalized", "legacy", "publication", "other", "invalid")}
    texts = sorted(map(tuple, feed.ambiguous_amount_text(spark, scratch).collect()))
    assert texts == [(0, "R$ 1.234", 1.234, "dot_thousands"), (1, "1,234.5", 1.2345, "us_style")]
    nulls = {r.field: (r.nulls, r.filled) for r in feed.field_null_profile(spark, scratch).collect()}
    assert len(nulls) == 25 and nulls["id"] == (0, 3) and nulls["objeto"] == (3, 0)


def test_store_export_and_method_report(spark, scratch):
    spark.createDataFrame([(6, "Pregão")], "modality_code int, modality_name string").write.parquet(f"{scratch}/modalities.parquet")
    day = dt.datetime(2024, 12, 31, 23)
    tables(spark, scratch, SCANS, RESPONSES, [
        {"id": "a", "modalidade_licitacao": "pregao", "ano_compra": 2024, "valor_total_homologado": 3.0, "data_publicacao": day, "notes": "n"},
        {"id": "b", "modalidade_licitacao": "PREGÃO", "ano_compra": 2024, "valor_total_homologado": 1.0}, {"id": "c", "ano_compra": 2024}])
    found = {tuple(r) for r in store_reports.awarded_amount_by_modality_year(spark, scratch).collect()}
    assert found == {(6, 2024, 2, 4.0, 2.0), (None, 2024, 1, None, None)}
    out = store_reports.export_store_by_publication_month(spark, scratch, f"{scratch}/export")
    assert {(r.id, r.notes, r.data_publicacao, r.pub_year, r.pub_month) for r in out.collect()} == {
        ("a", "n", day, 2024, 12), ("b", None, None, None, None), ("c", None, None, None, None)}


SCANS = [(name, WHEN, None, None, None, None, None, cap, None) for name, cap in
         (("done", None), ("capped", 2), ("failed", None), ("gap", None), ("empty", None), ("none", None), ("bad", 0))]
ONE = [{"id": "a"}]
RESPONSES = [("done", 1, 200, page(ONE * 2, 2)), ("done", 2, 200, page(ONE)), ("done", 3, 200, page(ONE)),
             ("capped", 1, 200, page(ONE, 9)), ("capped", 2, 200, page(ONE * 3)), ("capped", 3, 200, page(ONE)),
             ("failed", 1, 200, page(ONE, 3)), ("failed", 2, 503, "busy"), ("failed", 3, 200, page(ONE)),
             ("gap", 1, 200, page(ONE, 3)), ("gap", 3, 200, page(ONE)), ("empty", 1, 200, page(ONE)), ("empty", 2, 200, page([])),
             ("bad", 1, 200, page(ONE, 1))]


def test_pages_within_the_cap_and_pages_to_fetch_next(spark, scratch):
    tables(spark, scratch, SCANS, RESPONSES)
    kept = sorted((r.scan_id, r.page) for r in paging.limit_pages(spark, scratch).collect())
    assert kept == sorted((s, p) for s, p, *_ in RESPONSES if s != "bad" and (s, p) != ("capped", 3))
    assert sorted(map(tuple, paging.resume_pending_pages(spark, scratch).collect())) == [("failed", 2), ("gap", 2), ("none", 1)]


def test_record_counts_per_page_scan_and_in_total(spark, scratch):
    tables(spark, scratch, SCANS, [r for r in RESPONSES if r[0] in ("done", "failed", "empty")])
    found = {(r.scan_id, r.page): r.records for r in paging.extraction_summary(spark, scratch).collect()}
    assert found == {("done", 1): 2, ("done", 2): 1, ("done", None): 3, ("empty", 1): 1, ("empty", None): 1, (None, None): 4}


def test_ids_that_reached_one_landing_only(spark, scratch):
    tables(spark, scratch, SCANS[:1], [("done", 1, 200, page([{"id": "both"}, {"id": "paged"}, {"ano_compra": "x", "id": "bad"}, {"id": " "}], 1))])
    land_feed(spark, scratch, [{"id": "both"}, {"id": " fed "}, {"id": "bad"}, {"id": "no", "ano_compra": "x"}])
    found = sorted(map(tuple, paging.feed_vs_responses_reconciliation(spark, scratch).collect()))
    assert found == [("bad", True, False), ("fed", True, False), ("paged", False, True)]
