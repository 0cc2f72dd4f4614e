"""Validate and normalize requested scans' settings, row by row.

The same rules as the driver-side argument checks in ``filters``, written as
Spark expressions so a whole table of requests is validated in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.strings import strip

DEFAULT_PAGE_SIZE = 10
PAGE_SIZE_RANGE = (1, 50)
DEFAULT_MAX_RETRIES = 1
MAX_RETRIES_RANGE = (1, 10)


def _date_setting(text: Column, run_date: Column) -> tuple[Column, Column]:
    """A date bound: ``YYYYMMDD`` or ``YYYY-MM-DD`` naming a real date; null
    or empty means the day before the run."""
    compact = text.rlike(r"^[0-9]{8}$")
    dashed = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    parsed = (
        F.when(compact, F.try_to_date(text, "yyyyMMdd"))
        .when(dashed, F.try_to_date(text, "yyyy-MM-dd"))
    )
    empty = text.isNull() | (text == "")
    value = F.when(empty, F.date_sub(run_date, 1)).otherwise(parsed)
    return value, empty | parsed.isNotNull()


def normalize_scan_settings(requests: DataFrame, name_invalid: bool = False) -> DataFrame:
    """One row per request: normalized settings (an invalid one is null) and
    ``valid``. Date order is not checked. With ``name_invalid``, also
    ``invalid_settings``, the names of the columns whose values are invalid."""
    run_date = F.to_date("requested_at")
    d0, d0_ok = _date_setting(F.col("date_initial"), run_date)
    d1, d1_ok = _date_setting(F.col("date_final"), run_date)
    uf = F.upper(strip(F.col("uf_filter")))
    uf_empty = F.col("uf_filter").isNull() | (F.col("uf_filter") == "")
    uf_ok = uf_empty | (F.char_length(uf) == 2)
    code_text = strip(F.col("modality_code"))
    code_empty = F.col("modality_code").isNull() | (F.col("modality_code") == "")
    code = F.when(code_text.rlike(r"^[+-]?[0-9]+$"), code_text.try_cast("int"))
    code_ok = code_empty | code.isNotNull()
    page_size = F.coalesce(F.col("page_size"), F.lit(DEFAULT_PAGE_SIZE))
    size_ok = page_size.between(*PAGE_SIZE_RANGE)
    max_pages_ok = F.col("max_pages").isNull() | (F.col("max_pages") >= 1)
    retries = F.coalesce(F.col("max_retries"), F.lit(DEFAULT_MAX_RETRIES))
    retries_ok = retries.between(*MAX_RETRIES_RANGE)
    accepted = {"date_initial": d0_ok, "date_final": d1_ok, "uf_filter": uf_ok, "modality_code": code_ok, "page_size": size_ok,
                "max_pages": max_pages_ok, "max_retries": retries_ok}
    invalid = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in accepted.items()]))
    return requests.select(
        "scan_id",
        F.when(d0_ok, d0).alias("date_initial"),
        F.when(d1_ok, d1).alias("date_final"),
        F.when(~uf_empty & uf_ok, uf).alias("uf"),
        F.when(~code_empty, code).cast("int").alias("modality_code"),
        F.when(size_ok, page_size).cast("int").alias("page_size"),
        F.when(max_pages_ok, F.col("max_pages")).cast("int").alias("max_pages"),
        F.when(retries_ok, retries).cast("int").alias("max_retries"),
        (d0_ok & d1_ok & uf_ok & code_ok & size_ok & max_pages_ok & retries_ok).alias("valid"),
        *([invalid.alias("invalid_settings")] if name_invalid else []),
    )
