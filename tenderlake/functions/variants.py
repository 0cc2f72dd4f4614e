"""Helpers over Spark's ``VARIANT`` type for schemaless JSON records.

Raw records are parsed once into a variant. A key that is absent comes back as
SQL NULL, while a key holding JSON ``null`` comes back as a variant null; so a
``coalesce`` over several lookups means "the first key present", which is the
alias rule of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Kinds of JSON values, as reported by ``variant_kind``: the leading word of
# the value's type name, lower-cased.
NULL = "void"
STRING = "string"
INTEGER = "bigint"
DECIMAL = "decimal"
DOUBLE = "double"
BOOLEAN = "boolean"
OBJECT = "object"
ARRAY = "array"
NUMBER_KINDS = (INTEGER, DECIMAL, DOUBLE)

_END_MARK = "end of value"


def enable_duplicate_keys(spark: SparkSession) -> None:
    """Let objects with a repeated key parse, the last value winning, as the
    feed's producers' JSON libraries do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def first_char(text: Column) -> Column:
    """The first character that is not JSON white space."""
    return F.substring(F.ltrim(text, F.lit(" \t\n\r")), 1, 1)


def parse(text: Column) -> Column:
    """Parse JSON text to a variant; null when the text is not exactly one JSON
    value.

    ``try_parse_json`` stops after the first complete value, so text such as
    ``{"a": 1} x`` would parse. The text is therefore parsed as the first element
    of a list whose second and last is a mark: whatever follows the value keeps the
    mark from being read in its place, or another element after it.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))
    whole = F.transform(F.array(listed), lambda v: F.when(
        (F.try_variant_get(v, "$[1]", "string") == _END_MARK) & F.try_variant_get(v, "$[2]", "variant").isNull(), F.try_variant_get(v, "$[0]", "variant")))
    return F.get(whole, F.lit(0))


def is_object_start(first: Column, parsed: Column) -> Column:
    """True when the text parsed and starts an object. Looking at the first
    character avoids walking a large record to learn its type."""
    return parsed.isNotNull() & (first == "{")


def get(v: Column, path: str) -> Column:
    """The variant at ``path`` (``a`` or ``a.b``); SQL NULL when absent or when
    a parent on the way is not an object."""
    return F.try_variant_get(v, "$." + path, "variant")


def variant_kind(v: Column) -> Column:
    """The kind of a value (one of the names above), or SQL NULL when absent.

    One call to ``schema_of_variant`` per value; callers keep the result as a
    column instead of repeating it in every branch that tests the kind.
    """
    return F.lower(F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0))


def json_text(v: Column) -> Column:
    """The compact JSON text of a present, non-null value (strings quoted)."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))
