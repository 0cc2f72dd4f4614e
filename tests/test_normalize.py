"""Normalization and validation of raw records, one case per row."""

import datetime as dt
import json

import pytest

from tenderlake import schema as S
from tenderlake.functions.variants import enable_duplicate_keys
from tenderlake.operators import normalize as N

# One record of each input layout. Agencies, numbers and purchases are made up for the test.
PUBLICATION = {
    "numeroControlePNCP": "90817263000150-1-000042/2023", "numeroCompra": 317, "anoCompra": "2023",
    "dataPublicacaoPncp": "2023-02-14T16:20:05.25", "objetoCompra": "  Aquisição de mudas de ipê ",
    "valorTotalHomologado": "R$ 48.210,75", "modalidadeNome": "Concurso", "situacaoCompraNome": "Suspensa",
    "orgaoEntidade": {"cnpj": "90.817.263/0001-50", "razaoSocial": "Prefeitura de Vila Imaginária", "poderId": "L", "esferaId": "M"},
    "unidadeOrgao": {"ufSigla": " to ", "municipioNome": "Vila Imaginária", "codigoUnidade": 77, "nomeUnidade": "Viveiro"},
    "dataAberturaProposta": "2023-03-01", "dataEncerramentoProposta": 1678700000, "linkSistemaOrigem": {"a": 1},
}
LEGACY = {
    "idContrato": 5521, "numeroAviso": "A-19", "anoCompra": 2019.0, "dataPublicacao": "2019-08-30 12:45",
    "objeto": "Pintura de faixas", "valorTotalHomologado": 730.4, "modalidadeLicitacao": "Convite", "statusContrato": "Encerrado",
    "cnpjContratada": "11 222 333 0001 44", "razaoSocialContratada": "Tintas Inventadas ME", "ufContratada": "rs",
    "municipioContratada": "Porto Fictício", "dataInicioVigencia": "2019-09-01T08:00:00-03:00", "dataFimVigencia": None,
}
PUBLICATION_FIELDS = {
    "id": "90817263000150-1-000042/2023", "numero_controle_pncp": "90817263000150-1-000042/2023", "numero_aviso": "317",
    "ano_compra": 2023, "objeto": "Aquisição de mudas de ipê", "valor_total_homologado": 48210.75, "modalidade_licitacao": "Concurso",
    "status_contrato": "Suspensa", "cnpj_orgao_entidade": "90817263000150",
    "razao_social_orgao_entidade": "Prefeitura de Vila Imaginária", "poder_id": "L", "esfera_id": "M", "uf_unidade_orgao": "TO",
    "municipio_unidade_orgao": "Vila Imaginária", "codigo_unidade_orgao": "77", "nome_unidade_orgao": "Viveiro",
    "data_publicacao": dt.datetime(2023, 2, 14, 16, 20, 5, 250000), "data_abertura_proposta": dt.datetime(2023, 3, 1),
    "data_encerramento_proposta": dt.datetime(2023, 3, 13, 9, 33, 20),
}
LEGACY_FIELDS = {
    "id": "5521", "numero_aviso": "A-19", "ano_compra": 2019, "objeto": "Pintura de faixas", "valor_total_homologado": 730.4,
    "modalidade_licitacao": "Convite", "status_contrato": "Encerrado", "cnpj_contratada": "11222333000144",
    "razao_social_contratada": "Tintas Inventadas ME", "uf_contratada": "RS", "municipio_contratada": "Porto Fictício",
    "data_publicacao": dt.datetime(2019, 8, 30, 12, 45), "data_inicio_vigencia": dt.datetime(2019, 9, 1, 11),
}


def normalize_texts(spark, texts):
    enable_duplicate_keys(spark)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "record_seq long, raw_json string")
    return {r["record_seq"]: r for r in N.normalize(df).collect()}


def one(spark, record):
    return normalize_texts(spark, [json.dumps(record)])[0]


@pytest.mark.parametrize("record,fields", [(PUBLICATION, PUBLICATION_FIELDS), (LEGACY, LEGACY_FIELDS)])
def test_each_layout_fills_its_fields_and_no_others(spark, record, fields):
    r = one(spark, record)
    assert r["valid"] and r["errors"] == []
    assert {name: r[name] for name in S.FIELD_NAMES if r[name] is not None} == fields


AMOUNTS = [
    ("R$ 1.234,56", 1234.56, True), ("12,5", 12.5, True), ("-R$ 1,50", -1.5, True), ("1.234", 1.234, True),
    ("1,234.56", 1.23456, True), ("1e3", 1000.0, True), (0, 0.0, True), (True, 1.0, True), ("", None, True),
    (None, None, True), (" ", None, False), ("R$", None, False), ("r$ 5", None, False), ("1.234.567", None, False),
    ("1,2,3", None, False), ("1d", None, False), ([1], None, False), ("n/d", None, False), ({"a": 1}, None, False),
]


@pytest.mark.parametrize("raw,expected,ok", AMOUNTS)
def test_amounts(spark, raw, expected, ok):
    r = one(spark, {"id": "a", "valor_total_homologado": raw})
    assert r["valor_total_homologado"] == (pytest.approx(expected) if expected is not None else None)
    assert ("valor_total_homologado" not in r["errors"]) == ok


YEARS = [(2024, 2024, True), (2024.0, 2024, True), ("2024", 2024, True), (" 2024 ", 2024, True), (True, 1, True),
         (2024.5, None, False), (2024.00000000001, None, False), ("", None, False), ("abc", None, False), ([1], None, False), (None, None, True)]


@pytest.mark.parametrize("raw,expected,ok", YEARS)
def test_years(spark, raw, expected, ok):
    r = one(spark, {"id": "y", "ano_compra": raw})
    assert r["ano_compra"] == expected
    assert ("ano_compra" not in r["errors"]) == ok


TIMESTAMPS = [
    ("2024-06-25", dt.datetime(2024, 6, 25), True),
    ("2024-06-25T07:09:09-03:00", dt.datetime(2024, 6, 25, 10, 9, 9), True),
    ("2024-06-25t07:09:09z", dt.datetime(2024, 6, 25, 7, 9, 9), True),
    ("2024-06-25 07:09", dt.datetime(2024, 6, 25, 7, 9), True),
    ("2024-06-25T07:09:09.5+01:30", dt.datetime(2024, 6, 25, 5, 39, 9, 500000), True),
    (1719299349, dt.datetime(2024, 6, 25, 7, 9, 9), True),
    (1719299349000, dt.datetime(2024, 6, 25, 7, 9, 9), True),
    ("1719299349", dt.datetime(2024, 6, 25, 7, 9, 9), True),
    ("", None, False), ("25/06/2024", None, False), ("2024-06", None, False),
    ("2024-02-30T00:00:00", None, False), ("2024-06-25T24:00:00", None, False), ("2024-06-25T07:09:60", None, False),
    ("2024-06-25\n", None, False),
    (True, None, False), (None, None, True),
]


@pytest.mark.parametrize("raw,expected,ok", TIMESTAMPS)
def test_timestamps(spark, raw, expected, ok):
    r = one(spark, {"id": "t", "data_publicacao": raw})
    assert r["data_publicacao"] == expected
    assert ("data_publicacao" not in r["errors"]) == ok


IDS = [(123, "123", True), (0, "0", True), (" a ", "a", True), ("  ", "", True), (True, "true", True),
       (None, None, False), ("", None, False)]


@pytest.mark.parametrize("raw,expected,ok", IDS)
def test_ids(spark, raw, expected, ok):
    r = one(spark, {"idContrato": raw})
    assert r["id"] == expected
    assert r["valid"] == ok


def test_text_tax_and_state_cleaning(spark):
    r = one(spark, {"id": "s", "objeto": "\t a b\n", "numero_aviso": 90005, "status_contrato": "  ",
                    "cnpj_contratada": "01-2", "cnpj_orgao_entidade": "n/a", "uf_contratada": " pe ",
                    "uf_unidade_orgao": "bahia", "municipio_contratada": " Recife \u001c"})
    assert r["objeto"] == "a b"
    assert r["numero_aviso"] == "90005"
    assert r["status_contrato"] is None
    assert r["cnpj_contratada"] == "012"
    assert r["cnpj_orgao_entidade"] is None
    assert r["uf_contratada"] == "PE"
    assert r["uf_unidade_orgao"] == "BAHIA"
    assert r["municipio_contratada"] == "Recife"


def test_alias_and_nesting_precedence(spark):
    rows = normalize_texts(spark, [
        json.dumps({"id": "p", "poder_id": None, "orgaoEntidade": {"poderId": "E", "cnpj": 394494}}),
        json.dumps({"id": "o", "orgaoEntidade": "x"}),
        json.dumps({"id": "q", "objeto": None, "objetoCompra": "x"}),
        json.dumps({"idContrato": None, "numeroControlePNCP": "x"}),
    ])
    assert rows[0]["poder_id"] is None and rows[0]["cnpj_orgao_entidade"] == "394494"
    assert rows[1]["valid"] and rows[1]["cnpj_orgao_entidade"] is None
    assert rows[2]["objeto"] is None
    assert rows[3]["errors"] == ["id"]


def test_records_that_are_not_objects(spark):
    rows = normalize_texts(spark, ["null", "3", "[]", '"s"', '{"a": 1} x', '{"id": "t", "x"', "NaN", "", '{"id":"a"}}',
                                   '{"id":"a"} {"id":"b"}', '{"id":"a"} x}', '[1] ]', '"a" "b"', '{"id":"a"},{"id":"b"}', '{"id":"a"}] ['])
    for r in rows.values():
        assert r["errors"] == ["record"] and not r["valid"]


def test_duplicate_keys_keep_the_last_value(spark):
    assert normalize_texts(spark, ['{"id": "d", "id": "e"}'])[0]["id"] == "e"


def test_errors_follow_field_order(spark):
    r = one(spark, {"ano_compra": "x", "valor_total_homologado": "y", "data_fim_vigencia": "z"})
    assert r["errors"] == ["id", "ano_compra", "valor_total_homologado", "data_fim_vigencia"]


def test_normalizing_normalized_output_is_idempotent(spark):
    first = one(spark, PUBLICATION)
    as_json = {name: (first[name].isoformat() if isinstance(first[name], dt.datetime) else first[name])
               for name in S.FIELD_NAMES}
    again = one(spark, as_json)
    assert all(again[n] == first[n] for n in S.FIELD_NAMES)


def test_result_does_not_depend_on_session_time_zone(spark):
    texts = [json.dumps({"id": "z", "data_publicacao": v}) for v in
             ("2024-06-25T07:09:09-03:00", 1719299349, "2024-06-25")]
    before = normalize_texts(spark, texts)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        after = normalize_texts(spark, texts)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [before[i]["data_publicacao"] for i in range(3)] == [after[i]["data_publicacao"] for i in range(3)]
