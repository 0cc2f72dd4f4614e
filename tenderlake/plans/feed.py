"""Jobs over the landed record feed (``feed_records``).

Each job takes the session and the folder holding the landed tables and
returns a DataFrame. Records are normalized in one narrow projection; rows
landed twice (same ``record_seq``, identical values) are collapsed *after*
projection, so the one shuffle carries only the columns a job needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.functions import variants as V
from tenderlake.functions.strings import strip
from tenderlake.operators import filters
from tenderlake.operators import normalize as N
from tenderlake.operators.modalities import with_modality_code
from tenderlake.operators.partitioning import spread
from tenderlake.operators.sequence import next_known_in_order
from tenderlake.operators.upsert import collapse_last
from tenderlake.session import materialize, new_output_dir, prepare
from tenderlake.sources.tables import FEED_RECORDS, MODALITIES, read_table

SEQ = "record_seq"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed, spread over the cores when the scan is too coarse."""
    prepare(spark)
    return spread(read_table(spark, data_dir, FEED_RECORDS), SEQ)


def normalized_feed(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), raw_text: tuple[str, ...] = ()
                    ) -> DataFrame:
    """Every distinct record judged and normalized: ``record_seq``, ``keep``
    columns of the feed, the 25 fields, ``errors`` and ``valid``."""
    norm = N.normalize(read_feed(spark, data_dir), raw_text=raw_text)
    cols = [SEQ, *keep, *S.FIELD_NAMES, N.ERRORS, N.VALID, *[N.raw_text_col(n) for n in raw_text]]
    return N.dedupe_by(norm.select(*cols), SEQ)


def canonical_feed(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = (), last_in: tuple[str, ...] = ()) -> DataFrame:
    """Valid distinct records as the 25 fields, then ``record_seq`` and ``keep``. With
    ``last_in``, only the last of each id in the order of these columns (some of ``keep``
    or ``record_seq``), and none for an empty id."""
    normalized = N.normalize(read_feed(spark, data_dir))
    if not last_in:
        return N.canonical(normalized, SEQ, keep)
    # Reduced to one record per id first, a valid one if there is any, so that the
    # others are hardly shuffled. Empty ids count as invalid: a filter on the id would
    # be pushed below the cleaning and parse every record again.
    valid = (F.col(N.VALID) & (F.col(S.KEY) != "")).alias(N.VALID)
    judged = normalized.select(*dict.fromkeys([*S.FIELD_NAMES, SEQ, *keep]), valid)
    return N.canonical(collapse_last(judged, (N.VALID, *last_in)), S.KEY, (SEQ, *keep))


# --- contracts of one state and method --------------------------------------------------------------

def flagship_state_modality_window(
    spark: SparkSession,
    data_dir: str,
    uf: str = "DF",
    modality: int | str = 6,
    start: str = "2021-01-01",
    end: str = "2025-12-31",
    run_date: dt.date | None = None,
) -> DataFrame:
    """Normalized valid contracts of one state and procurement method published
    in a date window. The three filters reach the Parquet scan before any
    record is parsed; records sharing an id stay separate rows."""
    feed = read_feed(spark, data_dir)
    feed = filters.filter_state(feed, "uf", uf)
    feed = filters.filter_modality(feed, "modality_code", modality)
    feed = filters.filter_date_window(feed, "pub_date", start, end, run_date or dt.date.today())
    return N.canonical(N.normalize(feed), SEQ)


# --- scan filters over the landed feed ---------------------------------------------------------

def filter_date_window(spark: SparkSession, data_dir: str, start: str | None = "20240101",
                       end: str | None = "2024-01-31", run_date: dt.date | None = None) -> DataFrame:
    """Feed rows published in ``[start, end]``; each missing bound is the day
    before ``run_date``. Bounds are ``YYYYMMDD`` or ``YYYY-MM-DD``."""
    feed = read_table(spark, data_dir, FEED_RECORDS)
    return filters.filter_date_window(feed, "pub_date", start, end, run_date or dt.date.today())


def filter_state(spark: SparkSession, data_dir: str, uf: str | None = " al ") -> DataFrame:
    """Feed rows of one state (argument stripped and upper-cased)."""
    return filters.filter_state(read_table(spark, data_dir, FEED_RECORDS), "uf", uf)


def filter_modality(spark: SparkSession, data_dir: str, code: int | str | None = 6) -> DataFrame:
    """Feed rows of one procurement method code; zero is a real code."""
    return filters.filter_modality(read_table(spark, data_dir, FEED_RECORDS), "modality_code", code)


# --- normalization and validation ---------------------------------------------------------------

def project_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record as the fixed 25-field contract, unknown keys dropped,
    absent fields null."""
    return canonical_feed(spark, data_dir)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record: valid, and the fields that make it invalid (``record`` when
    the text is not a JSON object)."""
    norm = N.normalize(read_feed(spark, data_dir)).select(SEQ, N.VALID, N.ERRORS)
    return N.dedupe_by(norm, SEQ)


QUARANTINE_COLUMNS = (SEQ, "scan_id", "landed_at", "raw_json", N.ERRORS)


def rejected_records(feed: DataFrame) -> DataFrame:
    """Invalid records with their raw text and reasons, one per record."""
    judged = N.dedupe_by(N.normalize(feed).select(*QUARANTINE_COLUMNS, N.VALID), SEQ)
    return judged.filter(~F.col(N.VALID)).drop(N.VALID)


def write_quarantine(rejected: DataFrame, location: str) -> DataFrame:
    """Write rejected records as a Parquet table and return it as read back."""
    rejected.write.mode("errorifexists").parquet(location)
    return rejected.sparkSession.read.parquet(location)


def quarantine_rejected_records(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Set invalid raw records aside, with their reasons, in a quarantine table
    (a new folder under the shared output root unless ``location`` is given)."""
    target = location or new_output_dir(spark, "quarantine")
    return write_quarantine(rejected_records(read_feed(spark, data_dir)), target)


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, invalid and total record counts of one validation pass."""
    judged = validate_records(spark, data_dir)
    return judged.agg(
        F.count_if(F.col(N.VALID)).alias("valid"),
        F.count_if(~F.col(N.VALID)).alias("invalid"),
        F.count(F.lit(1)).alias("total"),
    )


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rejected records each reason (a field name or ``record``)
    accounts for; a record with two reasons counts under both."""
    judged = validate_records(spark, data_dir).filter(~F.col(N.VALID))
    return judged.select(F.explode(N.ERRORS).alias("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("records"))


def quarantine_by_reason_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rejected records of each landing batch each reason accounts for,
    to route repairs to the system that produced the batch."""
    rejected = rejected_records(read_feed(spark, data_dir))
    return rejected.select("scan_id", F.explode(N.ERRORS).alias("reason")).groupBy("scan_id", "reason").agg(
        F.count(F.lit(1)).alias("records"))


def quarantine_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rejected record, the first valid one of the same contract that
    landed after it, so that only open cases need repair. Records without a usable
    id are ``unidentified``; an earlier valid record resolves nothing."""
    judged = N.dedupe_by(N.normalize(read_feed(spark, data_dir)).select(SEQ, "scan_id", "landed_at", "id", N.VALID), SEQ)
    identified = F.coalesce(F.col("id") != "", F.lit(False))
    resolved = next_known_in_order(judged.filter(identified), "id", ("landed_at", SEQ), F.when(F.col(N.VALID), F.col(SEQ)), "resolved_by")
    unidentified = judged.filter(~identified).withColumn("resolved_by", F.lit(None).cast("long"))
    status = F.when(~identified, "unidentified").when(F.col("resolved_by").isNotNull(), "resolved").otherwise("open")
    return resolved.unionByName(unidentified).filter(~F.col(N.VALID)).select(SEQ, "scan_id", "id", "resolved_by", status.alias("status"))


def malformed_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose raw text is not one JSON value at all."""
    feed = read_feed(spark, data_dir)
    bad = feed.filter(V.parse(F.col("raw_json")).isNull())
    out = bad.select(SEQ, "scan_id", F.char_length("raw_json").cast("int").alias("chars"))
    return N.dedupe_by(out, SEQ)


def dedupe_landed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without rows landed twice: one row per distinct row."""
    return read_feed(spark, data_dir).distinct()


# --- per-field raw values and cleaners ----------------------------------------------------------

def _object_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return N.parse_records(read_feed(spark, data_dir).select(SEQ, "raw_json"))


def _objects_only(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per record that is a JSON object, with ``cols``. The object
    test is applied after the dedupe so it is not pushed into the parse."""
    out = N.dedupe_by(df.select(SEQ, *cols, N.IS_OBJECT), SEQ)
    return out.filter(F.col(N.IS_OBJECT)).drop(N.IS_OBJECT)


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight agency and unit fields lifted to the top level, as JSON text."""
    out = N.flatten_nested(_object_records(spark, data_dir))
    return _objects_only(out, [f.name for f in S.nested_fields()])


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each aliased field's value from the first input key present, as JSON text."""
    out = N.resolve_aliases(_object_records(spark, data_dir))
    return _objects_only(out, [f.name for f in S.aliased_fields()])


def _cleaned(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> DataFrame:
    fields = tuple(S.BY_NAME[n] for n in names)
    return N.clean_fields(_object_records(spark, data_dir), fields)


def clean_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's id as stripped text, and whether it is present."""
    out = _cleaned(spark, data_dir, ("id",))
    return _objects_only(out.withColumn("ok", F.col(N.ok_col("id"))), ["id", "ok"])


def clean_blank_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen free-text fields stringified and stripped, blank as null."""
    names = S.names_of(S.TEXT)
    return _objects_only(_cleaned(spark, data_dir, names), list(names))


def clean_tax_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier and agency tax numbers reduced to their digits."""
    names = S.names_of(S.TAX_ID)
    return _objects_only(_cleaned(spark, data_dir, names), list(names))


def clean_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier and unit state codes stripped and upper-cased."""
    names = S.names_of(S.STATE)
    return _objects_only(_cleaned(spark, data_dir, names), list(names))


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The awarded amount as a double, and whether it could be read."""
    name = "valor_total_homologado"
    out = _cleaned(spark, data_dir, (name,)).withColumn("ok", F.col(N.ok_col(name)))
    return _objects_only(out, [name, "ok"])


def coerce_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase year as an integer, and whether it could be read."""
    name = "ano_compra"
    out = _cleaned(spark, data_dir, (name,)).withColumn("ok", F.col(N.ok_col(name)))
    return _objects_only(out, [name, "ok"])


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five date-time fields as timestamps, listing those unreadable."""
    names = S.names_of(S.TIMESTAMP)
    out = _cleaned(spark, data_dir, names)
    bad = F.array_compact(F.array(*[F.when(~F.col(N.ok_col(n)), F.lit(n)) for n in names]))
    return _objects_only(out.withColumn("bad_fields", bad), [*names, "bad_fields"])


# --- feed quality reports -----------------------------------------------------------------------

def field_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the 25 fields, how many valid records leave it null."""
    canon = canonical_feed(spark, data_dir)
    counts = canon.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(n).isNull()).alias(n) for n in S.FIELD_NAMES],
    )
    stacked = counts.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("nulls")) for n in S.FIELD_NAMES]))
        .alias("p"),
    )
    return stacked.select(
        F.col("p.field").alias("field"),
        F.col("p.nulls").alias("nulls"),
        (F.col("_rows") - F.col("p.nulls")).alias("filled"),
    )


def dialect_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per landing month and input dialect: invalid, normalized,
    legacy, publication or other, by which keys the record carries."""
    parsed = N.parse_records(read_feed(spark, data_dir).select(SEQ, "raw_json", "landed_at"))
    rec = F.col(N.PARSED)

    def has(*keys: str):
        cond = None
        for k in keys:
            c = V.get(rec, k).isNotNull()
            cond = c if cond is None else (cond | c)
        return cond

    dialect = (
        F.when(~F.col(N.IS_OBJECT), F.lit("invalid"))
        .when(has("id"), F.lit("normalized"))
        .when(has("idContrato", "cnpjContratada", "statusContrato"), F.lit("legacy"))
        .when(has("orgaoEntidade", "unidadeOrgao", "numeroControlePNCP", "objetoCompra"), F.lit("publication"))
        .otherwise(F.lit("other"))
    )
    per_record = N.dedupe_by(
        parsed.select(SEQ, F.trunc(F.to_date("landed_at"), "month").alias("month"), dialect.alias("dialect")), SEQ
    )
    return per_record.groupBy("month", "dialect").agg(F.count(F.lit(1)).alias("records"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records by days between publication and landing, in delay buckets."""
    feed = N.dedupe_by(read_feed(spark, data_dir).select(SEQ, "pub_date", "landed_at"), SEQ)
    delay = F.datediff(F.to_date("landed_at"), F.col("pub_date"))
    bucket = (
        F.when(delay < 0, F.lit("negative"))
        .when(delay <= 1, F.lit("0-1"))
        .when(delay <= 7, F.lit("2-7"))
        .when(delay <= 30, F.lit("8-30"))
        .when(delay <= 180, F.lit("31-180"))
        .otherwise(F.lit("over 180"))
    )
    return feed.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("records"))


def modality_name_to_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct procurement method name found in valid records, the code
    it folds to (accents, case, hyphens and spacing ignored) and how many
    records carry that exact name."""
    canon = canonical_feed(spark, data_dir).filter(F.col("modalidade_licitacao").isNotNull())
    names = canon.groupBy("modalidade_licitacao").agg(F.count(F.lit(1)).alias("records"))
    coded = with_modality_code(names, "modalidade_licitacao", read_table(spark, data_dir, MODALITIES))
    return coded.select("modalidade_licitacao", F.col("modality_code").cast("int"), "records")


def filter_attribute_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose server-side filter attributes (state, method code)
    disagree with the record's own unit state and method name."""
    canon = canonical_feed(spark, data_dir, keep=("uf", "modality_code"))
    coded = with_modality_code(canon, "modalidade_licitacao", read_table(spark, data_dir, MODALITIES), "name_code")
    mismatches = F.array_compact(F.array(
        F.when(F.col("uf").isNotNull() & F.col("uf_unidade_orgao").isNotNull()
               & (F.col("uf") != F.col("uf_unidade_orgao")), F.lit("uf")),
        F.when(F.col("modality_code").isNotNull() & F.col("name_code").isNotNull()
               & (F.col("modality_code") != F.col("name_code")), F.lit("modality")),
    ))
    out = coded.select(SEQ, "uf", "uf_unidade_orgao", "modality_code", F.col("name_code").cast("int"),
                       mismatches.alias("mismatches"))
    return out.filter(F.size("mismatches") > 0)


def heavy_hitter_agencies(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Buying agencies that publish at least ``share`` of all valid records.

    Counts come from one partially aggregated group-by, so an agency holding
    a large share of the feed is pre-aggregated in every map task. The
    threshold needs the total, read from the small aggregated table; counts
    are exact, which is within any approximation bound.
    """
    canon = canonical_feed(spark, data_dir).filter(F.col("cnpj_orgao_entidade").isNotNull())
    counts = canon.groupBy(F.col("cnpj_orgao_entidade").alias("cnpj")).agg(F.count(F.lit(1)).alias("records"))
    counts = materialize(counts, "agency_counts")
    total = counts.agg(F.sum("records")).first()[0] or 0
    return counts.filter(F.col("records") >= F.lit(share * total))


AMBIGUOUS_DOT_THOUSANDS = r"^-?[0-9]{1,3}\.[0-9]{3}$"


def ambiguous_amount_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records whose amount text may not mean what its publisher meant:
    ``1.234`` read as a decimal fraction (``dot_thousands``) or US-style
    ``1,234.56`` read with the comma as the decimal point (``us_style``)."""
    name = "valor_total_homologado"
    norm = N.valid_only(normalized_feed(spark, data_dir, raw_text=(name,)))
    raw = F.col(N.raw_text_col(name))
    t = F.replace(F.replace(strip(raw), F.lit("R$"), F.lit("")), F.lit(" "), F.lit(""))
    us_style = t.contains(",") & t.contains(".") & (F.locate(".", F.reverse(t)) < F.locate(",", F.reverse(t)))
    pattern = F.when(t.rlike(AMBIGUOUS_DOT_THOUSANDS), F.lit("dot_thousands")).when(us_style, F.lit("us_style"))
    out = norm.filter(raw.isNotNull()).select(SEQ, raw.alias("raw_amount"), name, pattern.alias("pattern"))
    return out.filter(F.col("pattern").isNotNull())



# --- DuckDB statements of what some jobs return (used by the tests) -------------------------------

FILTER_DATE_WINDOW_SQL = "SELECT * FROM feed_records WHERE pub_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'"

FILTER_STATE_SQL = "SELECT * FROM feed_records WHERE uf = 'AL'"

FILTER_MODALITY_SQL = "SELECT * FROM feed_records WHERE modality_code = 6"

DEDUPE_LANDED_FEED_SQL = "SELECT DISTINCT * FROM feed_records"

LATE_ARRIVAL_REPORT_SQL = """
SELECT CASE WHEN d < 0 THEN 'negative' WHEN d <= 1 THEN '0-1' WHEN d <= 7 THEN '2-7'
            WHEN d <= 30 THEN '8-30' WHEN d <= 180 THEN '31-180' ELSE 'over 180' END AS bucket,
       count(*) AS records
FROM (SELECT DISTINCT record_seq, CAST(landed_at AS DATE) - pub_date AS d FROM feed_records)
GROUP BY ALL
"""
