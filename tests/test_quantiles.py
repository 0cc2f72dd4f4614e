"""Exact quantiles by bracketing agree with a full sort, also when the
brackets are made narrow enough that every group needs them."""

import random

import pytest
from pyspark.sql import functions as F

from tenderlake.operators.quantiles import exact_quantiles
from tenderlake.plans import store_reports
from tests.conftest import data_root


def nearest_rank(values, q100):
    values = sorted(values)
    k = max(1, -(-q100 * len(values) // 100))
    return values[k - 1]


@pytest.mark.parametrize("accuracy", [4, 50, 100_000])
def test_matches_full_sort(spark, accuracy):
    random.seed(7)
    rows = [("hot", float(random.randint(0, 40))) for _ in range(3000)]  # a dominant group with many ties
    rows += [(f"g{i % 9}", float(random.randint(-5, 500))) for i in range(700)] + [(None, 1.0), (None, 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.p50, r.p90, r.p99)
           for r in exact_quantiles(df, "g", "v", (0.5, 0.9, 0.99), ["p50", "p90", "p99"], accuracy).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    for g, vals in groups.items():
        assert got[g] == (len(vals), nearest_rank(vals, 50), nearest_rank(vals, 90), nearest_rank(vals, 99)), g


def test_report_agrees_with_percentile_disc(spark):
    data_dir = f"{data_root()}/sf0.01"
    store = store_reports.read_store(spark, data_dir).filter(F.col("valor_total_homologado").isNotNull())
    disc = store.groupBy("modalidade_licitacao").agg(
        F.count(F.lit(1)).alias("awarded"),
        *[F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY valor_total_homologado)").alias(n)
          for q, n in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))])
    ours = store_reports.exact_amount_percentiles_by_modality(spark, data_dir, accuracy=20)
    assert sorted(map(tuple, ours.collect()), key=str) == sorted(map(tuple, disc.collect()), key=str)
