"""Cleaners: one raw JSON value in, one typed value out.

A raw value is described by three columns computed once per field: the
variant itself, its kind (``variant_kind``) and its text (the variant cast to
string: strings unquoted, numbers and booleans as JSON text, containers as
compact JSON). Some cleaners also need prepared columns (``prepare``),
computed in their own projection, so that expensive string work is done once
per value rather than once per branch that mentions it. ``value`` and ``ok`` then only combine those
columns.

``ok`` is false only where the value must reject the whole record (ids,
purchase year, amount, the five timestamps); text, tax-number and state
cleaners never reject. Absent keys arrive as SQL NULL and JSON ``null`` as
kind ``void``; both clean to null.

Everything is a native Spark expression: no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.functions import variants as V
from tenderlake.functions.strings import blank_to_null, strip

# A decimal number: optional sign, digits with at most one point, optional
# exponent. Spark's double cast alone would also take '1d' or hex floats.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_OR_INF = r"(?i)^[+-]?(nan|inf|infinity)\z"
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
ISO_DATETIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[Tt ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?"
    r"([Zz]|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
# Epoch numbers above this magnitude are milliseconds, not seconds.
MILLIS_THRESHOLD = 2e10
# Seconds from the epoch to 0001-01-01 and to 9999-12-31 23:59:59.
_MIN_EPOCH_SECONDS = -62135596800
_MAX_EPOCH_SECONDS = 253402300799


@dataclass(frozen=True)
class RawValue:
    """Columns describing one field's raw value (see module doc)."""

    raw: Column
    kind: Column
    text: Column
    prepared: dict[str, Column] | None = None

    def prep(self, name: str) -> Column:
        return self.prepared[name]


def _true() -> Column:
    return F.lit(True)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _absent_or_null(r: RawValue) -> Column:
    return r.raw.isNull() | (r.kind == V.NULL)


def amount_text(text: Column) -> Column:
    """Brazilian money text reduced to a plain number text: stripped, every
    ``R$`` and ASCII space removed, and when a comma remains, dots dropped as
    thousands separators and commas turned into decimal points."""
    t = F.replace(F.replace(strip(text), F.lit("R$"), F.lit("")), F.lit(" "), F.lit(""))
    dotted = F.replace(F.replace(t, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(t.contains(","), dotted).otherwise(t)


# A trailing UTC offset (``Z`` or ``±HH:MM``) of ISO text, upper-cased.
_OFFSET_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
_NUMERIC_OFFSET = r"([+-])([0-9]{2}):([0-9]{2})$"

# Names of the prepared columns each cleaner kind needs.
PREPARED = {
    S.AMOUNT: ("number",),
    S.INTEGER: ("stripped",),
    S.TIMESTAMP: ("local", "offset", "epoch"),
}


def prepare(kind: str, r: RawValue) -> dict[str, Column]:
    """The prepared columns a cleaner kind needs, by name (see ``PREPARED``).

    Timestamps get: ``local``, ISO text without its offset, upper-cased (null
    unless the text has the accepted ISO form); ``offset``, the offset in
    minutes (0 without one, null when out of range); ``epoch``, a Unix time
    number from a JSON number or numeric text.
    """
    is_text = r.kind == V.STRING
    if kind == S.AMOUNT:
        return {"number": F.when(is_text, amount_text(r.text))}
    if kind == S.INTEGER:
        return {"stripped": F.when(is_text, strip(r.text))}
    if kind == S.TIMESTAMP:
        iso = is_text & r.text.rlike(ISO_DATETIME)
        sign = F.when(F.regexp_extract(r.text, _NUMERIC_OFFSET, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        hours = F.regexp_extract(r.text, _NUMERIC_OFFSET, 2)
        minutes = F.regexp_extract(r.text, _NUMERIC_OFFSET, 3)
        offset = (
            F.when(hours == "", F.lit(0))
            .when((hours.cast("int") <= 23) & (minutes.cast("int") <= 59),
                  sign * (hours.cast("int") * 60 + minutes.cast("int")))
        )
        numeric = strip(r.text)
        epoch = (
            F.when(r.kind.isin(*V.NUMBER_KINDS), F.try_variant_get(r.raw, "$", "double"))
            .when(is_text & ~iso & numeric.rlike(DECIMAL_NUMBER), numeric.try_cast("double"))
        )
        return {
            "local": F.when(iso, F.regexp_replace(F.upper(r.text), _OFFSET_SUFFIX, "")),
            "offset": F.when(iso, offset),
            "epoch": epoch,
        }
    return {}


def _id_missing(r: RawValue) -> Column:
    return _absent_or_null(r) | ((r.kind == V.STRING) & (r.text == ""))


def clean_id(r: RawValue) -> Column:
    """Record key as text. Absent, null or ``""`` is an error; emptiness is
    tested before stripping, so a blank id strips to ``""`` and stays valid."""
    return F.when(~_id_missing(r), F.when(r.kind == V.STRING, strip(r.text)).otherwise(r.text))


def clean_text(r: RawValue) -> Column:
    """Free text: stringified, stripped, blank to null. Never rejects."""
    return blank_to_null(r.text)


def clean_tax_id(r: RawValue) -> Column:
    """Tax number: only its decimal digits (any script) are kept; nothing left
    gives null. No length or check-digit test. Never rejects."""
    return F.nullif(F.regexp_replace(r.text, r"\P{Nd}", ""), F.lit(""))


def clean_state(r: RawValue) -> Column:
    """State code: stripped and upper-cased, blank to null, any length kept."""
    return F.upper(blank_to_null(r.text))


def clean_amount(r: RawValue) -> Column:
    """Awarded amount as a double from a JSON number, a boolean or money text.
    ``""`` is null; text that is not a decimal number (or nan/inf) rejects."""
    t = r.prep("number")
    readable = (r.text != "") & (t.rlike(DECIMAL_NUMBER) | t.rlike(NAN_OR_INF))
    value = (
        F.when(r.kind.isin(*V.NUMBER_KINDS), F.try_variant_get(r.raw, "$", "double"))
        .when(r.kind == V.BOOLEAN, F.when(r.text == "true", F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((r.kind == V.STRING) & readable, t.try_cast("double"))
    )
    return value


def clean_integer(r: RawValue) -> Column:
    """Whole number: integral JSON numbers, booleans (1/0) and integer text
    with white space around. Fractions, ``""``, other text, lists and objects
    reject. No range test beyond what a 64-bit integer holds."""
    as_dec = F.try_variant_get(r.raw, "$", "decimal(38,10)")
    as_dbl = F.try_variant_get(r.raw, "$", "double")
    value = (
        F.when(r.kind == V.INTEGER, F.try_variant_get(r.raw, "$", "bigint"))
        .when((r.kind == V.DECIMAL) & r.text.rlike(r"^-?[0-9]+(\.0*)?$"), as_dec.try_cast("bigint"))
        .when((r.kind == V.DOUBLE) & (as_dbl == F.floor(as_dbl)), as_dbl.try_cast("bigint"))
        .when(r.kind == V.BOOLEAN, F.when(r.text == "true", F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when((r.kind == V.STRING) & r.prep("stripped").rlike(INTEGER_TEXT), r.prep("stripped").try_cast("bigint"))
    )
    return value


def epoch_to_timestamp(x: Column) -> Column:
    """Unix time (seconds, or milliseconds above 2e10 in magnitude) as a UTC
    wall-clock ``timestamp_ntz``; null when outside years 1..9999."""
    seconds = F.when(F.abs(x) > MILLIS_THRESHOLD, x / 1000.0).otherwise(x)
    in_range = seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    micros = F.round(seconds * 1_000_000).cast("bigint")
    return F.when(in_range, F.timestamp_add("MICROSECOND", micros, _epoch()))


def clean_timestamp(r: RawValue) -> Column:
    """Date-time from ISO-8601 text (``YYYY-MM-DD``, optionally ``T`` or a
    space and ``HH:MM[:SS[.ffffff]]``, optionally ``Z`` or ``±HH:MM``; an
    offset converts to UTC, none keeps the wall-clock value), or from Unix
    time given as a JSON number or numeric text. The calendar check (no
    February 30, no hour 24) is Spark's own string-to-timestamp cast."""
    local = r.prep("local").try_cast("timestamp_ntz")
    zoned = F.timestamp_add("MINUTE", -r.prep("offset"), local)
    return (
        F.when(r.prep("epoch").isNotNull(), epoch_to_timestamp(r.prep("epoch")))
        .when(r.prep("offset").isNotNull(), zoned)
    )


def is_ok(kind: str, r: RawValue, value: Column) -> Column:
    """Whether a field's raw value is acceptable, given its cleaned ``value``
    column: present values of the rejecting kinds must clean to non-null
    (an empty amount text is the one exception: it means no amount)."""
    if kind == S.ID:
        return ~_id_missing(r)
    if kind not in S.REJECTING_KINDS:
        return _true()
    readable = value.isNotNull()
    if kind == S.AMOUNT:
        readable = readable | ((r.kind == V.STRING) & (r.text == ""))
    return _absent_or_null(r) | readable


CLEANERS = {
    S.ID: clean_id,
    S.TEXT: clean_text,
    S.TAX_ID: clean_tax_id,
    S.STATE: clean_state,
    S.AMOUNT: clean_amount,
    S.INTEGER: clean_integer,
    S.TIMESTAMP: clean_timestamp,
}
