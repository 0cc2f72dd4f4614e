"""Publish the contract table for dashboards and backends.

Contracts name their agency, unit and supplier as written when they were landed, so
one agency goes by several names. The published layer has a list of each, with the
name that is current, and contracts that carry these names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.operators.modalities import with_modality_code
from tenderlake.plans.batches import read_store
from tenderlake.session import new_output_dir
from tenderlake.sources.tables import MODALITIES, read_table


@dataclass(frozen=True)
class Party:
    """A list to publish: its key columns, the column with its name in contracts, and
    the column under which the current name is published."""

    table: str
    key: tuple[str, ...]
    written: str
    name: str


PARTIES = (
    Party("agencies", ("cnpj_orgao_entidade",), "razao_social_orgao_entidade", "agency_name"),
    Party("units", ("cnpj_orgao_entidade", "codigo_unidade_orgao"), "nome_unidade_orgao", "unit_name"),
    Party("suppliers", ("cnpj_contratada",), "razao_social_contratada", "supplier_name"),
)

PUBLISHED = ("id", "data_publicacao", "valor_total_homologado", "modality_code", "cnpj_orgao_entidade", "agency_name",
             "codigo_unidade_orgao", "unit_name", "cnpj_contratada", "supplier_name")


def current_names(contracts: DataFrame, party: Party) -> DataFrame:
    """One row per key without nulls: its current name and its number of
    ``contracts``.

    The current name is the one on the contract published last. A contract without
    a date counts as the oldest, and of names equally recent the first in code point
    order is taken. It is null when no contract has a name.
    """
    age = F.lit("9999-12-31").cast("timestamp_ntz") - F.col("data_publicacao")
    recency = F.struct(age.isNull().alias("undated"), age.alias("age"), F.col(party.written).alias("text"))
    name = F.min_by(party.written, F.when(F.col(party.written).isNotNull(), recency)).alias(party.name)
    return contracts.dropna(subset=list(party.key)).groupBy(*party.key).agg(name, F.count("*").alias("contracts"))


def publish(contracts: DataFrame, modalities: DataFrame, location: str) -> DataFrame:
    """Write the tables ``agencies``, ``units``, ``suppliers`` and ``contracts`` under
    ``location`` and return the contracts as written.

    The lists are written first and joined as read back, so Spark knows their size and
    sends a list to all tasks only when it is small.
    """
    spark = contracts.sparkSession
    published = with_modality_code(contracts, "modalidade_licitacao", modalities)
    for party in PARTIES:
        names = current_names(contracts, party)
        names.write.parquet(f"{location}/{party.table}")
        listed = spark.read.schema(names.schema).parquet(f"{location}/{party.table}")
        published = published.join(listed.drop("contracts"), list(party.key), "left")
    published = published.select(*PUBLISHED)
    published.write.parquet(f"{location}/contracts")
    return spark.read.schema(published.schema).parquet(f"{location}/contracts")


def publish_dashboard_layer(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The published contracts, each with its method's code and the current names of
    its agency, unit and supplier."""
    return publish(read_store(spark, data_dir), read_table(spark, data_dir, MODALITIES), location or new_output_dir(spark, "dashboard_layer"))


PUBLISH_DASHBOARD_LAYER_SQL = """
WITH agencies AS (
  SELECT cnpj_orgao_entidade AS k, first(razao_social_orgao_entidade ORDER BY data_publicacao DESC NULLS LAST, razao_social_orgao_entidade) AS agency_name
  FROM contracts_store WHERE razao_social_orgao_entidade IS NOT NULL GROUP BY 1),
units AS (
  SELECT cnpj_orgao_entidade AS k, codigo_unidade_orgao AS u, first(nome_unidade_orgao ORDER BY data_publicacao DESC NULLS LAST, nome_unidade_orgao) AS unit_name
  FROM contracts_store WHERE nome_unidade_orgao IS NOT NULL GROUP BY 1, 2),
suppliers AS (
  SELECT cnpj_contratada AS k, first(razao_social_contratada ORDER BY data_publicacao DESC NULLS LAST, razao_social_contratada) AS supplier_name
  FROM contracts_store WHERE razao_social_contratada IS NOT NULL GROUP BY 1),
methods AS (
  SELECT modality_code, trim(regexp_replace(replace(lower(strip_accents(modality_name)), '-', ' '), '\\s+', ' ', 'g')) AS folded FROM modalities)
SELECT c.id, c.data_publicacao, c.valor_total_homologado, m.modality_code, c.cnpj_orgao_entidade, a.agency_name,
       c.codigo_unidade_orgao, u.unit_name, c.cnpj_contratada, s.supplier_name
FROM contracts_store c
LEFT JOIN methods m ON m.folded = trim(regexp_replace(replace(lower(strip_accents(c.modalidade_licitacao)), '-', ' '), '\\s+', ' ', 'g'))
LEFT JOIN agencies a ON a.k = c.cnpj_orgao_entidade
LEFT JOIN units u ON u.k = c.cnpj_orgao_entidade AND u.u = c.codigo_unidade_orgao
LEFT JOIN suppliers s ON s.k = c.cnpj_contratada
"""
