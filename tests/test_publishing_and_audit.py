"""The published layer and the audit trail on small tables, and their laws on landed ones."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.operators import normalize as N
from tenderlake.plans import loads, publishing
from tests.conftest import data_root
from tests.test_loads_and_scans import WHEN, page, tables

DATA = f"{data_root()}/sf0.001"


def test_names_are_the_latest_and_lists_have_one_row_per_key(spark, scratch):
    day = dt.datetime(2024, 1, 1)
    held = [  # agency, unit, its names, supplier, its name, published
        ("a1", "u1", "Old", "Unit", "s1", "Zeta", day), ("a1", "u1", "New", None, "s1", "Alpha", day), ("a1", "u2", None, "Other", "s1", None, day + dt.timedelta(days=5)),
        ("a1", None, "Newest", "No code", None, "Nobody", day + dt.timedelta(days=1)), ("a2", "u1", "Undated", "Same code", "s2", None, None), ("a2", "u1", "Dated", "Z", "s2", None, day - dt.timedelta(days=9000)),
    ]
    names = ("cnpj_orgao_entidade", "codigo_unidade_orgao", "razao_social_orgao_entidade", "nome_unidade_orgao", "cnpj_contratada", "razao_social_contratada", "data_publicacao")
    rows = [{"id": str(i), "modalidade_licitacao": "PREGÃO - eletrônico"} | dict(zip(names, r)) for i, r in enumerate(held)]
    store = spark.createDataFrame([tuple(row.get(f.name) for f in S.STORE_SCHEMA.fields) for row in rows], S.STORE_SCHEMA)
    methods = spark.createDataFrame([(6, "Pregão Eletrônico")], "modality_code int, modality_name string")
    found = {r.id: r for r in publishing.publish(store, methods, scratch).collect()}
    assert [(r.agency_name, r.unit_name, r.supplier_name, r.modality_code) for _, r in sorted(found.items())] == [
        ("Newest", "Unit", "Alpha", 6), ("Newest", "Unit", "Alpha", 6), ("Newest", "Other", "Alpha", 6), ("Newest", None, None, 6),
        ("Dated", "Z", None, 6), ("Dated", "Z", None, 6)]
    lists = {t: sorted(map(tuple, spark.read.parquet(f"{scratch}/{t}").collect())) for t in ("agencies", "units", "suppliers")}
    assert lists == {"agencies": [("a1", "Newest", 4), ("a2", "Dated", 2)], "suppliers": [("s1", "Alpha", 3), ("s2", None, 2)],
                     "units": [("a1", "u1", "Unit", 2), ("a1", "u2", "Other", 1), ("a2", "u1", "Z", 2)]}


def test_trail_names_the_last_record_of_each_contract(spark, scratch):
    scans = [("late", WHEN + dt.timedelta(days=1), None, None, None, None, None, None, None), ("a", WHEN, None, None, None, None, None, None, None),
             ("failed", WHEN, None, None, None, None, None, None, None)]
    responses = [("a", 1, 200, page([{"id": "n1", "objeto": "x"}, {"objeto": "no id"}, {"id": " "}], 2)), ("a", 2, 200, page([{"id": " old "}, {"id": "n1"}])),
                 ("late", 1, 200, page([{"id": "n1", "objeto": "y"}], 1)), ("failed", 1, 500, "down")]
    tables(spark, scratch, scans, responses, [{"id": "old"}, {"id": "other"}])
    found = sorted(tuple(r) for r in loads.raw_record_audit_trail(spark, scratch, f"{scratch}/archive").collect())
    assert [(*r[:4], json.loads(r[4]), *r[5:]) for r in found] == [
        ("n1", "late", 1, 0, {"id": "n1", "objeto": "y"}, 3, False), ("old", "a", 2, 0, {"id": " old "}, 1, True)]
    archive = spark.read.parquet(f"{scratch}/archive")
    assert archive.count() == 6 and [json.loads(r.record_json) for r in archive.filter("not valid").collect()] == [{"objeto": "no id"}]


def test_trail_explains_the_table_and_the_counters(spark):
    trail = loads.raw_record_audit_trail(spark, DATA).cache()
    run = loads.run_scans(spark, DATA)
    assert trail.agg(F.sum("writes")).first()[0] == run.counters.agg(F.sum("operations")).first()[0]
    again = N.normalize(trail.select(F.col("record_json").alias("raw_json"))).select(*S.FIELD_NAMES)
    stored = run.table.join(trail.select("id"), "id", "left_semi").select(*S.FIELD_NAMES)
    assert trail.count() == stored.count() and again.exceptAll(stored).count() == 0
