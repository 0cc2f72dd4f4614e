"""Scan filters (date window, state, procurement method) and key guards.

Filter arguments are validated and normalized once on the driver, then used
as literals, so Catalyst folds them and pushes the predicates into the Parquet
scan. The same rules also validate a requested scan's settings row by row, as
Spark expressions (see ``scan_settings``).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DATE_FORMS = (re.compile(r"([0-9]{4})([0-9]{2})([0-9]{2})"), re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})"))


def parse_date_bound(value: str | dt.date | None, run_date: dt.date) -> dt.date:
    """A window bound from ``YYYYMMDD`` or ``YYYY-MM-DD``; null or empty
    means the day before ``run_date``. Anything else raises ``ValueError``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if value is None or value == "":
        return run_date - dt.timedelta(days=1)
    for form in _DATE_FORMS:
        m = form.fullmatch(str(value))
        if m:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    raise ValueError(f"date bound must be YYYYMMDD or YYYY-MM-DD: {value!r}")


def normalize_state_arg(uf: str | None) -> str | None:
    """State filter argument: stripped and upper-cased; empty means no
    filter; any other length than two raises ``ValueError``."""
    if uf is None:
        return None
    text = str(uf).strip().upper()
    if text == "":
        return None
    if len(text) != 2:
        raise ValueError(f"state code must have two characters: {uf!r}")
    return text


def normalize_modality_arg(code: int | str | None) -> int | None:
    """Procurement method argument: an integer or integer text (white space
    around allowed); null or empty means no filter; zero is a real code."""
    if code is None:
        return None
    if isinstance(code, bool):
        raise ValueError(f"modality code must be an integer: {code!r}")
    if isinstance(code, int):
        return code
    if code == "":
        return None
    text = str(code).strip()
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        raise ValueError(f"modality code must be an integer: {code!r}")
    return int(text)


def filter_date_window(
    df: DataFrame,
    col: str,
    start: str | dt.date | None,
    end: str | dt.date | None,
    run_date: dt.date,
) -> DataFrame:
    """Rows whose date lies in ``[start, end]`` inclusive. Each missing bound
    is the day before ``run_date``; bound order is not checked."""
    lo = parse_date_bound(start, run_date)
    hi = parse_date_bound(end, run_date)
    return df.filter(F.col(col).between(F.lit(lo), F.lit(hi)))


def filter_state(df: DataFrame, col: str, uf: str | None) -> DataFrame:
    """Rows of one state; a null column never matches; no argument keeps all."""
    code = normalize_state_arg(uf)
    return df if code is None else df.filter(F.col(col) == F.lit(code))


def filter_modality(df: DataFrame, col: str, code: int | str | None) -> DataFrame:
    """Rows of one procurement method code; no argument keeps all."""
    value = normalize_modality_arg(code)
    return df if value is None else df.filter(F.col(col) == F.lit(value))


def key_present(key: Column) -> Column:
    """A key that is neither null nor the empty string (blank text counts)."""
    return key.isNotNull() & (key != F.lit(""))


def drop_keyless_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """Skip rows whose key is missing or empty; a key of only spaces stays."""
    return df.filter(key_present(F.col(key)))
