"""Paged API responses: decoding, where each scan stops, and its records.

A scan is one paginated query. Its landed responses hold every HTTP attempt,
possibly landed twice, possibly fetched again after a restart. The page
walk of the extractor (fetch page 1, 2, ... until the declared last page, an
empty page or an error) is re-expressed as per-scan aggregates: each page is
decoded independently and in parallel, and only small per-scan summaries
meet in a shuffle. No scan is ever walked in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions import variants as V
from tenderlake.functions.strings import strip

RECORDS = "records"
EMPTY = "empty"
ERROR = "error"

# Message keys tried in order when describing an error body.
ERROR_MESSAGE_KEYS = ("message", "mensagem", "detail", "titulo", "error")
# Detail reported when an error body has no text at all.
NO_DETAIL = "Sem detalhe retornado no corpo da resposta."
DETAIL_MAX_CHARS = 500

_BODY = "_body"
_FIRST = "_first"


def latest_responses(responses: DataFrame) -> DataFrame:
    """For each ``(scan_id, page)`` the row fetched last (copies count once).

    ``max_by`` aggregates partially, so a page fetched many times is reduced
    in each map task before the shuffle.
    """
    cols = responses.columns
    latest = responses.groupBy("scan_id", "page").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("fetched_at", "attempt")).alias("_r")
    )
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def _truthy(v: Column, kind: Column) -> Column:
    """JSON truthiness: not null, false, zero, empty text, list or object."""
    return (
        F.when(v.isNull() | (kind == V.NULL), F.lit(False))
        .when(kind == V.BOOLEAN, v.cast("string") == "true")
        .when(kind.isin(*V.NUMBER_KINDS), F.try_variant_get(v, "$", "double") != 0)
        .when(kind == V.STRING, v.cast("string") != "")
        .when(kind == V.ARRAY, F.array_size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(kind == V.OBJECT, F.size(F.try_variant_get(v, "$", "map<string,variant>")) > 0)
        .otherwise(F.lit(False))
    )


def _as_int(v: Column, kind: Column) -> Column:
    """An integer from a JSON number (fractions truncated toward zero) or from
    integer text with white space around; null otherwise."""
    text = strip(v.cast("string"))
    return (
        F.when(kind.isin(*V.NUMBER_KINDS), F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when((kind == V.STRING) & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint"))
    ).try_cast("int")


def decode_pages(latest: DataFrame) -> DataFrame:
    """Classify each page's response as ``records``, ``empty`` or ``error``.

    Adds ``outcome``, ``record_count``, ``declared_total`` (null on error
    pages), ``items`` (the records as an array of variants, null unless the page
    has records) and ``misshapen`` (an error because an object without error
    status has no list of records). The body is parsed once.
    """
    body = F.col("body")
    out = latest.withColumn("_first", V.first_char(body)).withColumn(_BODY, F.when(F.col("status") != 204, V.parse(body)))
    parsed = F.col(_BODY)
    out = out.withColumn("_kind", F.when(F.col("_first") == "[", F.lit(V.ARRAY))
                         .when(F.col("_first") == "{", F.lit(V.OBJECT))
                         .when(parsed.isNotNull(), F.lit("scalar")))
    out = out.withColumns({
        "_data": F.when(F.col("_kind") == V.OBJECT, V.get(parsed, "data")),
        "_total_pt": F.when(F.col("_kind") == V.OBJECT, V.get(parsed, "totalPaginas")),
        "_total_en": F.when(F.col("_kind") == V.OBJECT, V.get(parsed, "totalPages")),
    })
    out = out.withColumns({
        "_data_kind": V.variant_kind(F.col("_data")),
        "_total_pt_kind": V.variant_kind(F.col("_total_pt")),
        "_total_en_kind": V.variant_kind(F.col("_total_en")),
    })
    items = (
        F.when(F.col("_kind") == V.ARRAY, F.try_variant_get(parsed, "$", "array<variant>"))
        .when(F.col("_data_kind") == V.ARRAY, F.try_variant_get(F.col("_data"), "$", "array<variant>"))
    )
    out = out.withColumn("_items", items)
    failed = (
        F.col("status").isNull() | (F.col("status") >= 400)
        | ((F.col("status") != 204) & (parsed.isNull() | (F.col("_kind") == "scalar")))
        | ((F.col("_kind") == V.OBJECT) & F.col("_data").isNotNull() & (F.col("_data_kind") != V.ARRAY))
    )
    out = out.withColumns({"_failed": failed, "_count": F.coalesce(F.array_size("_items"), F.lit(0))})
    is_failed, count = F.col("_failed"), F.col("_count")
    outcome = F.when(is_failed, F.lit(ERROR)).when(count == 0, F.lit(EMPTY)).otherwise(F.lit(RECORDS))
    total = (
        F.when(is_failed, F.lit(None).cast("int"))
        .when((F.col("status") == 204) | (F.col("_kind") == V.ARRAY), F.col("page"))
        .when(_truthy(F.col("_total_pt"), F.col("_total_pt_kind")), _as_int(F.col("_total_pt"), F.col("_total_pt_kind")))
        .otherwise(_as_int(F.col("_total_en"), F.col("_total_en_kind")))
    )
    out = out.withColumns({
        "outcome": outcome,
        "record_count": F.when(is_failed, F.lit(0)).otherwise(count).cast("int"),
        "declared_total": total.cast("int"),
        "items": F.when(~is_failed & (count > 0), F.col("_items")),
        "misshapen": is_failed & (F.col("status") < 400) & (F.col("_kind") == V.OBJECT) & parsed.isNotNull(),
    })
    helpers = ["_first", _BODY, "_kind", "_data", "_total_pt", "_total_en", "_data_kind", "_total_pt_kind", "_total_en_kind", "_items",
               "_failed", "_count"]
    return out.drop(*helpers)


def predicate_barrier(df: DataFrame) -> DataFrame:
    """``df`` unchanged, behind a generator that filters cannot be pushed
    through. A filter on a decoded column would otherwise be pushed below the
    decoding projection with the whole decoding inlined into its condition,
    parsing every body twice. The generator also stops column pruning, so it
    is used only where such a filter is needed; elsewhere consumers aggregate
    with conditions instead of filtering."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def first_missing_pages(pages: DataFrame) -> DataFrame:
    """Per scan, the smallest page number (from 1) that was never landed.

    A page is missing when it is 1 and absent, or when the page before it is
    present and it is not; found with an anti-join, not a per-scan walk.
    """
    present = pages.select("scan_id", "page").distinct()
    after = present.select("scan_id", (F.col("page") + 1).alias("page"))
    firsts = present.select("scan_id").distinct().withColumn("page", F.lit(1))
    candidates = after.unionByName(firsts).join(present, ["scan_id", "page"], "left_anti")
    return candidates.groupBy("scan_id").agg(F.min("page").alias("first_missing"))


def requests_made(answers: DataFrame, settings: DataFrame) -> DataFrame:
    """The requests that fetching each scan page by page comes to, given the API's
    ``answers`` by ``scan_id, page, attempt`` and each scan's ``max_pages`` and
    ``max_retries``.

    A page in error is requested again until an attempt succeeds, has the wrong
    shape (asking again would not help) or is the last allowed. A scan ends after
    a page left in error, an empty page, its page cap or the total that page 1
    declares. A request without an answer counts as failed and has null answers.
    Returns every request with its answer and ``wait_seconds``, the pause before
    the next attempt, longer after a timeout.
    """
    limits = settings.select("scan_id", "max_pages", "max_retries")
    answers = answers.dropDuplicates(["scan_id", "page", "attempt"])
    tried = decode_pages(answers.join(limits, "scan_id").where("attempt <= max_retries"))
    settled = (F.col("outcome") != ERROR) | F.col("misshapen")
    pages = tried.groupBy("scan_id", "page").agg(
        F.min(F.when(settled, F.struct("attempt", "outcome", "declared_total"))).alias("end"))
    ends = pages.groupBy("scan_id").agg(
        F.min(F.when(F.coalesce(F.col("end.outcome") != RECORDS, F.lit(True)), F.col("page"))).alias("ended"),
        F.max(F.when(F.col("page") == 1, F.col("end.declared_total"))).alias("total"))
    walks = (limits.join(ends, "scan_id", "left").join(first_missing_pages(pages), "scan_id", "left")
             .withColumn("first_missing", F.coalesce("first_missing", F.lit(1)))
             .withColumn("last", F.least("ended", "first_missing", "max_pages", F.when(F.col("total").isNotNull(), F.greatest("total", F.lit(1))))))
    unanswered = walks.where("last = first_missing").select("scan_id", F.col("last").alias("page"), F.col("max_retries").alias("attempts"))
    asked = pages.join(walks, "scan_id").where("page <= last").select(
        "scan_id", "page", F.coalesce("end.attempt", "max_retries").alias("attempts"))
    missing = unanswered.join(pages, ["scan_id", "page"], "left_anti")
    requests = asked.unionByName(missing).select("scan_id", "page", "attempts", F.explode(F.sequence(F.lit(1), "attempts")).alias("attempt"))
    wait = F.when(F.col("attempt") == F.col("attempts"), 0).when(
        F.col("transport_error").startswith("timeout"), 2 * F.col("attempt")).otherwise(F.col("attempt"))
    return requests.join(answers, ["scan_id", "page", "attempt"], "left").select(
        "scan_id", "page", "attempt", "status", "url", "body", "transport_error", "fetched_at", wait.cast("int").alias("wait_seconds"))


def truncate(decoded: DataFrame, caps: DataFrame | None = None) -> DataFrame:
    """Where each scan's page walk ends: ``scan_id, last_page, failed,
    incomplete``.

    The walk reads pages 1, 2, ...: a records page is counted and ends the
    walk when its number equals the bound (page 1's declared total, at least
    1; unknown bounds nothing); an empty page ends it uncounted; an error
    ends it and fails the scan; a page never landed ends it and leaves the
    scan incomplete. With ``caps`` (``scan_id, max_pages``) the walk also
    ends after the capped page. Equivalently: take the first page that is
    empty, failed or missing; if the bound comes earlier, the scan ends there.
    """
    summary = decoded.groupBy("scan_id").agg(
        F.min(F.when(F.col("outcome") == EMPTY, F.col("page"))).alias("_empty"),
        F.min(F.when(F.col("outcome") == ERROR, F.col("page"))).alias("_error"),
        F.max(F.when(F.col("page") == 1, F.col("declared_total"))).alias("_total"),
    )
    summary = summary.join(first_missing_pages(decoded), "scan_id", "left")
    bound = F.when(F.col("_total").isNotNull(), F.greatest(F.col("_total"), F.lit(1)))
    if caps is not None:
        summary = summary.join(caps.select("scan_id", "max_pages"), "scan_id", "left")
        bound = F.least(bound, F.col("max_pages"))
    event = F.least(F.col("_empty"), F.col("_error"), F.col("first_missing"))
    by_bound = bound.isNotNull() & (bound < event)
    return summary.select(
        "scan_id",
        F.when(by_bound, bound).otherwise(event - 1).cast("int").alias("last_page"),
        (~by_bound & F.coalesce(event == F.col("_error"), F.lit(False))).alias("failed"),
        (~by_bound & F.coalesce(event == F.col("first_missing"), F.lit(False))).alias("incomplete"),
    )


def counted_responses(latest: DataFrame, walk: DataFrame, include_incomplete: bool = False) -> DataFrame:
    """The final responses of counted pages (1 to ``last_page``) of scans
    that did not fail (nor, unless asked, stay incomplete), still undecoded.

    Joining before decoding keeps the join's inferred conditions away from
    the decoding expressions, so callers decode each counted page once.
    """
    keep = ~F.col("failed") if include_incomplete else (~F.col("failed") & ~F.col("incomplete"))
    ok = walk.filter(keep).select("scan_id", "last_page")
    return latest.join(ok, "scan_id").filter(F.col("page") <= F.col("last_page")).drop("last_page")


def counted_records(latest: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Every record of the counted pages of scans that neither fail nor stay
    incomplete, from the final responses of each page (see ``explode_items``
    for ``keep_parsed``)."""
    walk = truncate(decode_pages(latest))
    return explode_items(decode_pages(counted_responses(latest, walk)), keep_parsed)


def explode_items(pages: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """One row per record of the given pages: ``scan_id, page, pos`` (0-based)
    and ``record_json``, the record's compact JSON text. With
    ``keep_parsed`` the already parsed record is kept too (``record``, and
    ``record_is_object``), so normalizing it needs no second parse."""
    # The outer form, filtered after the generator: for the plain form Spark
    # infers a size(items) > 0 filter below it, which would inline the whole
    # decoding into that filter and parse every body again.
    exploded = pages.select("scan_id", "page", F.posexplode_outer("items").alias("pos", "_item")).filter(
        F.col("pos").isNotNull())
    out = exploded.select("scan_id", "page", F.col("pos").cast("int"), F.to_json("_item").alias("record_json"),
                          "_item")
    if not keep_parsed:
        return out.drop("_item")
    return out.withColumnRenamed("_item", "record").withColumn(
        "record_is_object", F.substring(F.col("record_json"), 1, 1) == "{")


def with_error_detail(df: DataFrame, out: str = "detail") -> DataFrame:
    """Add ``out``, the most useful message of a failed response: the
    transport error when there was no response; for a JSON object body the
    first truthy of its message keys as text, else its JSON text cut to 500
    characters; for any other body its stripped text cut to 500, or a fixed
    placeholder. The body is parsed once, its message keys read in one
    lookup."""
    keys = list(ERROR_MESSAGE_KEYS)
    struct_type = "struct<" + ", ".join(f"`{k}`: variant" for k in keys) + ">"
    staged = df.withColumn("_ed_first", V.first_char(F.col("body"))).withColumn("_ed_parsed", V.parse(F.col("body")))
    staged = staged.withColumn("_ed_object", F.col("_ed_parsed").isNotNull() & (F.col("_ed_first") == "{"))
    staged = staged.withColumn(
        "_ed_keys", F.try_variant_get(F.when(F.col("_ed_object"), F.col("_ed_parsed")), "$", struct_type))
    staged = staged.withColumns({f"_ed_kind{i}": V.variant_kind(F.col("_ed_keys")[k]) for i, k in enumerate(keys)})
    message = F.coalesce(*[
        F.when(_truthy(F.col("_ed_keys")[k], F.col(f"_ed_kind{i}")), F.col("_ed_keys")[k].cast("string"))
        for i, k in enumerate(keys)
    ])
    stripped = strip(F.coalesce(F.col("body"), F.lit("")))
    detail = (
        F.when(F.col("status").isNull(), F.col("transport_error"))
        .when(F.col("_ed_object"), F.coalesce(message, F.substring(F.to_json(F.col("_ed_parsed")), 1, DETAIL_MAX_CHARS)))
        .when(stripped != "", F.substring(stripped, 1, DETAIL_MAX_CHARS))
        .otherwise(F.lit(NO_DETAIL))
    )
    helpers = ["_ed_first", "_ed_parsed", "_ed_object", "_ed_keys", *[f"_ed_kind{i}" for i in range(len(keys))]]
    return staged.withColumn(out, detail).drop(*helpers)
