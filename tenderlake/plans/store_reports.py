"""Reports over the keyed contract table (``contracts_store``).

All are aggregations with map-side partial aggregation, so a dominant state,
agency or method is pre-aggregated in every task before the shuffle. Top-k
reports rank with a row-number filter, which Spark turns into a per-task
group limit below the shuffle; only ``k`` rows per group travel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.operators.modalities import with_modality_code
from tenderlake.operators.quantiles import DEFAULT_ACCURACY, exact_quantiles
from tenderlake.session import new_output_dir, prepare
from tenderlake.sources.tables import CONTRACTS_STORE, MODALITIES, read_table

AMOUNT = "valor_total_homologado"


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, CONTRACTS_STORE).select(*S.STORE_COLUMNS)


def _month(col: str) -> F.Column:
    return F.trunc(F.to_date(F.col(col)), "month")


def _amount_aggs() -> list:
    return [
        F.count(F.lit(1)).alias("contracts"),
        F.count(AMOUNT).alias("awarded_contracts"),
        F.sum(AMOUNT).alias("total_awarded"),
    ]


def awarded_amount_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts and awarded amounts per unit state and publication month."""
    store = read_store(spark, data_dir).filter(F.col("data_publicacao").isNotNull())
    return store.groupBy(F.col("uf_unidade_orgao").alias("uf"), _month("data_publicacao").alias("month")).agg(
        *_amount_aggs())


def awarded_amount_by_sphere_and_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts and awarded amounts per level of government and branch."""
    return read_store(spark, data_dir).groupBy("esfera_id", "poder_id").agg(*_amount_aggs())


def awarded_amount_by_modality_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Awarded amounts per procurement method code (matched from the stored
    method name) and purchase year."""
    store = read_store(spark, data_dir).select("modalidade_licitacao", "ano_compra", AMOUNT)
    coded = with_modality_code(store, "modalidade_licitacao", read_table(spark, data_dir, MODALITIES))
    return coded.groupBy(F.col("modality_code").cast("int").alias("modality_code"), "ano_compra").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.sum(AMOUNT).alias("total_awarded"),
        F.avg(AMOUNT).alias("avg_awarded"),
    )


def top_agencies_by_awarded_amount(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` buying agencies with the largest total awarded amount, each
    with its most frequent stored name (ties to the smallest text)."""
    store = read_store(spark, data_dir)
    totals = store.filter(F.col("cnpj_orgao_entidade").isNotNull() & F.col(AMOUNT).isNotNull()).groupBy(
        F.col("cnpj_orgao_entidade").alias("cnpj")).agg(
        F.count(F.lit(1)).alias("contracts"), F.sum(AMOUNT).alias("total_awarded"))
    top = totals.orderBy(F.desc("total_awarded"), F.asc("cnpj")).limit(k)
    names = (
        store.filter(F.col("razao_social_orgao_entidade").isNotNull())
        .join(F.broadcast(top.select(F.col("cnpj").alias("cnpj_orgao_entidade"))), "cnpj_orgao_entidade", "left_semi")
        .groupBy("cnpj_orgao_entidade", "razao_social_orgao_entidade").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("cnpj_orgao_entidade").alias("cnpj"))
        .agg(F.min_by("razao_social_orgao_entidade", F.struct(-F.col("n"), F.col("razao_social_orgao_entidade")))
             .alias("name"))
    )
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("total_awarded"), F.asc("cnpj"))).cast("int"))
    return ranked.join(names, "cnpj", "left").select("rank", "cnpj", "name", "contracts", "total_awarded")


def top_suppliers_per_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` suppliers with the largest awarded amount in each state."""
    store = read_store(spark, data_dir).filter(
        F.col("uf_contratada").isNotNull() & F.col("cnpj_contratada").isNotNull() & F.col(AMOUNT).isNotNull())
    totals = store.groupBy(F.col("uf_contratada").alias("uf"), F.col("cnpj_contratada").alias("cnpj")).agg(
        F.count(F.lit(1)).alias("contracts"), F.sum(AMOUNT).alias("total_awarded"))
    w = Window.partitionBy("uf").orderBy(F.desc("total_awarded"), F.asc("cnpj"))
    ranked = totals.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("uf", F.col("rank").cast("int"), "cnpj", "contracts", "total_awarded")


def monthly_publications_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publications per state and month, with a running total over months."""
    store = read_store(spark, data_dir).filter(
        F.col("uf_unidade_orgao").isNotNull() & F.col("data_publicacao").isNotNull())
    monthly = store.groupBy(F.col("uf_unidade_orgao").alias("uf"), _month("data_publicacao").alias("month")).agg(
        F.count(F.lit(1)).alias("publications"))
    w = Window.partitionBy("uf").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_total", F.sum("publications").over(w).cast("bigint"))


def proposal_window_days_by_modality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days proposal windows stay open, per stored method name."""
    store = read_store(spark, data_dir).filter(
        F.col("data_abertura_proposta").isNotNull() & F.col("data_encerramento_proposta").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("data_abertura_proposta"), F.col("data_encerramento_proposta"))
    days = micros / 86_400_000_000.0
    return store.groupBy("modalidade_licitacao").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.avg(days).alias("avg_days"),
        F.min(days).alias("min_days"),
        F.max(days).alias("max_days"),
    )


def contracts_active_on_date(spark: SparkSession, data_dir: str,
                             at: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Contracts whose term covers the instant ``at``."""
    when = F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    store = read_store(spark, data_dir)
    active = store.filter((F.col("data_inicio_vigencia") <= when) & (when <= F.col("data_fim_vigencia")))
    return active.select("id", "cnpj_contratada", "data_inicio_vigencia", "data_fim_vigencia", AMOUNT)


def contract_date_inconsistencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored contracts whose dates contradict each other: a term ending
    before it starts, proposals closing before they open, or opening before
    publication."""
    c = F.col
    issues = F.array_compact(F.array(
        F.when(c("data_fim_vigencia") < c("data_inicio_vigencia"), F.lit("term")),
        F.when(c("data_encerramento_proposta") < c("data_abertura_proposta"), F.lit("proposal")),
        F.when(c("data_abertura_proposta") < c("data_publicacao"), F.lit("opening")),
    ))
    out = read_store(spark, data_dir).select("id", issues.alias("issues"))
    return out.filter(F.size("issues") > 0)


QUANTILES = (0.5, 0.9, 0.99)


def exact_amount_percentiles_by_modality(spark: SparkSession, data_dir: str,
                                         accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of awarded amounts
    per stored method name (the smallest amount with at least that share of
    the group at or below it). A dominant method name is never gathered in
    one task: an approximate pass brackets each rank and only the bracket is
    gathered (see ``operators/quantiles``)."""
    store = read_store(spark, data_dir).filter(F.col(AMOUNT).isNotNull())
    names = [f"p{int(round(q * 100))}" for q in QUANTILES]
    out = exact_quantiles(store, "modalidade_licitacao", AMOUNT, QUANTILES, names, accuracy)
    return out.select("modalidade_licitacao", F.col("n").alias("awarded"), *names)


def approx_amount_percentiles_by_modality(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of awarded amounts per
    stored method name, in one bounded-memory pass (rank error about
    1/``accuracy`` of the group)."""
    store = read_store(spark, data_dir).filter(F.col(AMOUNT).isNotNull())
    agg = store.groupBy("modalidade_licitacao").agg(
        F.count(F.lit(1)).alias("awarded"),
        F.percentile_approx(AMOUNT, list(QUANTILES), accuracy).alias("_p"),
    )
    return agg.select("modalidade_licitacao", "awarded",
                      *[F.col("_p")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(QUANTILES)])


def approx_distinct_suppliers_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct suppliers per supplier state
    (HyperLogLog++, fixed memory per state)."""
    store = read_store(spark, data_dir).filter(F.col("uf_contratada").isNotNull() & F.col("cnpj_contratada").isNotNull())
    return store.groupBy(F.col("uf_contratada").alias("uf")).agg(
        F.approx_count_distinct("cnpj_contratada", rsd).cast("double").alias("suppliers"))


def approx_distinct_agencies_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct buying agencies publishing per month."""
    store = read_store(spark, data_dir).filter(
        F.col("data_publicacao").isNotNull() & F.col("cnpj_orgao_entidade").isNotNull())
    return store.groupBy(_month("data_publicacao").alias("month")).agg(
        F.approx_count_distinct("cnpj_orgao_entidade", rsd).cast("double").alias("agencies"))


MAX_RECORDS_PER_FILE = 5_000_000


def export_by_publication_month(store: DataFrame, location: str) -> DataFrame:
    """Write ``store`` to ``location`` partitioned by publication year and
    month (null dates in their own partition) and return it as read back. Small
    months are written by one task each, large ones by several."""
    out = store.withColumns({
        "pub_year": F.year("data_publicacao").cast("int"),
        "pub_month": F.month("data_publicacao").cast("int"),
    })
    (out.hint("rebalance", "pub_year", "pub_month").write.mode("errorifexists").partitionBy("pub_year", "pub_month")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(location))
    spark = store.sparkSession
    return spark.read.schema(out.schema).option("basePath", location).parquet(location).select(
        *store.columns, F.col("pub_year").cast("int"), F.col("pub_month").cast("int"))


def export_store_by_publication_month(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The contract table written to a folder partitioned by publication
    year and month for downstream readers."""
    return export_by_publication_month(read_store(spark, data_dir), location or new_output_dir(spark, "export"))


# --- DuckDB statements of what some reports return (used by the tests) ----------------------------

AWARDED_AMOUNT_BY_STATE_MONTH_SQL = """
SELECT uf_unidade_orgao AS uf, CAST(date_trunc('month', data_publicacao) AS DATE) AS month,
       count(*) AS contracts, count(valor_total_homologado) AS awarded_contracts,
       sum(valor_total_homologado) AS total_awarded
FROM contracts_store WHERE data_publicacao IS NOT NULL GROUP BY ALL
"""

AWARDED_AMOUNT_BY_SPHERE_AND_BRANCH_SQL = """
SELECT esfera_id, poder_id, count(*) AS contracts, count(valor_total_homologado) AS awarded_contracts,
       sum(valor_total_homologado) AS total_awarded
FROM contracts_store GROUP BY ALL
"""

TOP_SUPPLIERS_PER_STATE_SQL = """
WITH t AS (
  SELECT uf_contratada AS uf, cnpj_contratada AS cnpj, count(*) AS contracts,
         sum(valor_total_homologado) AS total_awarded
  FROM contracts_store
  WHERE uf_contratada IS NOT NULL AND cnpj_contratada IS NOT NULL AND valor_total_homologado IS NOT NULL
  GROUP BY ALL)
SELECT uf, CAST(rank AS INTEGER) AS rank, cnpj, contracts, total_awarded FROM (
  SELECT *, row_number() OVER (PARTITION BY uf ORDER BY total_awarded DESC, cnpj ASC) AS rank FROM t)
WHERE rank <= 5
"""

TOP_AGENCIES_BY_AWARDED_AMOUNT_SQL = """
WITH t AS (
  SELECT cnpj_orgao_entidade AS cnpj, count(*) AS contracts, sum(valor_total_homologado) AS total_awarded
  FROM contracts_store WHERE cnpj_orgao_entidade IS NOT NULL AND valor_total_homologado IS NOT NULL
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY total_awarded DESC, cnpj ASC) AS rank FROM t),
c AS (
  SELECT cnpj_orgao_entidade AS cnpj, razao_social_orgao_entidade AS name, count(*) AS cnt
  FROM contracts_store WHERE razao_social_orgao_entidade IS NOT NULL
  GROUP BY cnpj_orgao_entidade, razao_social_orgao_entidade),
n AS (SELECT cnpj, name, row_number() OVER (PARTITION BY cnpj ORDER BY cnt DESC, name ASC) AS k FROM c)
SELECT CAST(r.rank AS INTEGER) AS rank, r.cnpj, n.name, r.contracts, r.total_awarded
FROM r LEFT JOIN n ON n.cnpj = r.cnpj AND n.k = 1 WHERE r.rank <= 20
"""

MONTHLY_PUBLICATIONS_RUNNING_TOTAL_SQL = """
WITH m AS (
  SELECT uf_unidade_orgao AS uf, CAST(date_trunc('month', data_publicacao) AS DATE) AS month,
         count(*) AS publications
  FROM contracts_store WHERE uf_unidade_orgao IS NOT NULL AND data_publicacao IS NOT NULL GROUP BY ALL)
SELECT uf, month, publications,
       CAST(sum(publications) OVER (PARTITION BY uf ORDER BY month) AS BIGINT) AS running_total
FROM m
"""

PROPOSAL_WINDOW_DAYS_BY_MODALITY_SQL = """
SELECT modalidade_licitacao, count(*) AS contracts, avg(d) AS avg_days, min(d) AS min_days, max(d) AS max_days
FROM (SELECT modalidade_licitacao,
             (epoch_us(data_encerramento_proposta) - epoch_us(data_abertura_proposta)) / 86400000000.0 AS d
      FROM contracts_store
      WHERE data_abertura_proposta IS NOT NULL AND data_encerramento_proposta IS NOT NULL)
GROUP BY ALL
"""

CONTRACTS_ACTIVE_ON_DATE_SQL = """
SELECT id, cnpj_contratada, data_inicio_vigencia, data_fim_vigencia, valor_total_homologado
FROM contracts_store
WHERE data_inicio_vigencia <= TIMESTAMP '2025-01-01 00:00:00'
  AND TIMESTAMP '2025-01-01 00:00:00' <= data_fim_vigencia
"""

CONTRACT_DATE_INCONSISTENCIES_SQL = """
SELECT id, issues FROM (
  SELECT id, list_filter([
    CASE WHEN data_fim_vigencia < data_inicio_vigencia THEN 'term' END,
    CASE WHEN data_encerramento_proposta < data_abertura_proposta THEN 'proposal' END,
    CASE WHEN data_abertura_proposta < data_publicacao THEN 'opening' END], lambda x: x IS NOT NULL) AS issues
  FROM contracts_store)
WHERE len(issues) > 0
"""

EXACT_AMOUNT_PERCENTILES_BY_MODALITY_SQL = """
WITH v AS (
  SELECT modalidade_licitacao AS m, valor_total_homologado AS a,
         row_number() OVER (PARTITION BY modalidade_licitacao ORDER BY valor_total_homologado) AS rn,
         count(*) OVER (PARTITION BY modalidade_licitacao) AS n
  FROM contracts_store WHERE valor_total_homologado IS NOT NULL)
SELECT m AS modalidade_licitacao, max(n) AS awarded,
       min(a) FILTER (WHERE rn * 100 >= 50 * n) AS p50,
       min(a) FILTER (WHERE rn * 100 >= 90 * n) AS p90,
       min(a) FILTER (WHERE rn * 100 >= 99 * n) AS p99
FROM v GROUP BY m
"""
