"""Normalize raw JSON records to the canonical contract and validate them.

The whole step is a chain of narrow projections fused into one generated-code
stage: each record's text is parsed once into a variant, every input key the
field spec mentions is extracted in a single struct lookup, each field's raw
value is picked by the alias rules of ``tenderlake.schema`` and cleaned, and
the rejecting cleaners' verdicts are collected into an ``errors`` array. No
shuffle and no Python worker is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake import schema as S
from tenderlake.functions import cleaners as C
from tenderlake.functions import variants as V

PARSED = "_record"
IS_OBJECT = "_is_object"
KEYS = "_keys"
ERRORS = "errors"
VALID = "valid"
NOT_AN_OBJECT = "record"


def raw_col(name: str) -> str:
    return f"_raw_{name}"


def kind_col(name: str) -> str:
    return f"_kind_{name}"


def text_col(name: str) -> str:
    return f"_text_{name}"


def prep_col(name: str, part: str) -> str:
    return f"_prep_{part}_{name}"


def ok_col(name: str) -> str:
    return f"_ok_{name}"


def nested_col(parent: str) -> str:
    return f"_nested_{parent}"


def raw_text_col(name: str) -> str:
    return f"raw_{name}"


def _top_keys(fields: tuple[S.Field, ...]) -> list[str]:
    keys: list[str] = []
    for f in fields:
        for path in f.inputs:
            top = path.split(".")[0]
            if top not in keys:
                keys.append(top)
    return keys


def _nested_members(fields: tuple[S.Field, ...]) -> dict[str, list[str]]:
    members: dict[str, list[str]] = {}
    for f in fields:
        for path in f.inputs:
            if "." in path:
                parent, member = path.split(".", 1)
                members.setdefault(parent, [])
                if member not in members[parent]:
                    members[parent].append(member)
    return members


def _struct_of_variants(names: list[str]) -> str:
    return "struct<" + ", ".join(f"`{n}`: variant" for n in names) + ">"


def parse_records(df: DataFrame, text_col: str = "raw_json") -> DataFrame:
    """Add the parsed record (a variant, null when the text is not exactly one
    JSON value) and whether it is a JSON object."""
    text = F.col(text_col)
    out = df.withColumn("_first", V.first_char(text)).withColumn(PARSED, V.parse(text))
    return out.withColumn(IS_OBJECT, V.is_object_start(F.col("_first"), F.col(PARSED))).drop("_first")


def with_keys(df: DataFrame, fields: tuple[S.Field, ...] = S.FIELDS) -> DataFrame:
    """Extract every input key the fields read, in one lookup per record.

    ``_keys`` is a struct of variants, one per top-level key: SQL NULL when
    the key is absent, a variant null when it holds JSON null. Nested parents
    get their own struct of members, null when the parent is not an object.
    Non-object records yield no keys.
    """
    record = F.when(F.col(IS_OBJECT), F.col(PARSED))
    out = df.withColumn(KEYS, F.try_variant_get(record, "$", _struct_of_variants(_top_keys(fields))))
    nested = _nested_members(fields)
    if nested:
        out = out.withColumns({
            nested_col(parent): F.try_variant_get(F.col(KEYS)[parent], "$", _struct_of_variants(members))
            for parent, members in nested.items()
        })
    return out


def _path_value(path: str) -> Column:
    if "." in path:
        parent, member = path.split(".", 1)
        return F.col(nested_col(parent))[member]
    return F.col(KEYS)[path]


def raw_value(field: S.Field) -> Column:
    """The raw value of one field: the first of its input keys present, even
    when that key holds JSON null. Needs the columns of ``with_keys``."""
    return F.coalesce(*[_path_value(p) for p in field.inputs])


def with_raw_values(df: DataFrame, fields: tuple[S.Field, ...] = S.FIELDS) -> DataFrame:
    """Add one variant column per field holding its chosen raw value."""
    out = with_keys(df, fields)
    return out.withColumns({raw_col(f.name): raw_value(f) for f in fields})


def flatten_nested(df: DataFrame) -> DataFrame:
    """Lift the eight agency and unit fields to the top level as compact JSON
    text: the record's own key wins when present (even if null), otherwise the
    member of the nested object; a parent that is not an object is ignored."""
    fields = S.nested_fields()
    out = with_raw_values(df, fields)
    return out.withColumns({f.name: V.json_text(F.col(raw_col(f.name))) for f in fields})


def resolve_aliases(df: DataFrame) -> DataFrame:
    """Pick each aliased field's value from the first input key present, as
    compact JSON text (null when no key is present or the value is null)."""
    fields = S.aliased_fields()
    out = with_raw_values(df, fields)
    return out.withColumns({f.name: V.json_text(F.col(raw_col(f.name))) for f in fields})


def clean_fields(df: DataFrame, fields: tuple[S.Field, ...] = S.FIELDS) -> DataFrame:
    """From the parsed record, add each field's cleaned value and, for the
    fields that can reject a record, its ok flag.

    Fields that never reject (text, tax numbers, states) are cleaned straight
    from their raw value. The eight rejecting fields are staged: raw value,
    then kind and text, then the prepared strings the cleaner needs, then the
    value, then the ok flag. Each stage refers to the previous one by column,
    so type inspection and regular expressions run once per value and the
    fused generated code stays small.
    """
    out = with_keys(df, fields)
    stages, helpers = _cleaning_stages(df.sparkSession, tuple(fields))
    for stage in stages:
        out = out.withColumns(stage)
    return out.drop(*helpers)


_STAGE_CACHE: dict = {}


def _cleaning_stages(spark, fields: tuple[S.Field, ...]) -> tuple[list[dict[str, Column]], list[str]]:
    """The column expressions of ``clean_fields``, built once per Spark
    context: expressions are unresolved until applied, so they can be reused
    by every DataFrame, which saves rebuilding several hundred of them."""
    cache_key = (id(spark.sparkContext._jsc), fields)
    if cache_key in _STAGE_CACHE:
        return _STAGE_CACHE[cache_key]
    simple = [f for f in fields if f.kind not in S.REJECTING_KINDS]
    staged = [f for f in fields if f.kind in S.REJECTING_KINDS]

    def simple_value(f: S.Field) -> Column:
        raw = raw_value(f)
        return C.CLEANERS[f.kind](C.RawValue(raw, F.lit(None), raw.cast("string"))).cast(f.dtype)

    def described(f: S.Field) -> C.RawValue:
        prepared = {p: F.col(prep_col(f.name, p)) for p in C.PREPARED.get(f.kind, ())}
        return C.RawValue(F.col(raw_col(f.name)), F.col(kind_col(f.name)), F.col(text_col(f.name)), prepared)

    preps: dict[str, Column] = {}
    for f in staged:
        for part, col in C.prepare(f.kind, described(f)).items():
            preps[prep_col(f.name, part)] = col
    stages = [
        {**{f.name: simple_value(f) for f in simple}, **{raw_col(f.name): raw_value(f) for f in staged}},
        {**{kind_col(f.name): V.variant_kind(F.col(raw_col(f.name))) for f in staged},
         **{text_col(f.name): F.col(raw_col(f.name)).cast("string") for f in staged}},
        preps,
        {f.name: C.CLEANERS[f.kind](described(f)).cast(f.dtype) for f in staged},
        {ok_col(f.name): C.is_ok(f.kind, described(f), F.col(f.name)) for f in staged},
    ]
    helpers = [KEYS, *[nested_col(p) for p in _nested_members(fields)], *preps.keys()]
    helpers += [c for f in staged for c in (kind_col(f.name), text_col(f.name))]
    _STAGE_CACHE[cache_key] = ([s for s in stages if s], helpers)
    return _STAGE_CACHE[cache_key]


def errors_expr(fields: tuple[S.Field, ...] = S.FIELDS) -> Column:
    """Rejection reasons in field order; exactly ``['record']`` for a record
    that is not a JSON object."""
    per_field = F.array_compact(
        F.array(*[F.when(~F.col(ok_col(f.name)), F.lit(f.name)) for f in fields if f.kind in S.REJECTING_KINDS])
    )
    return F.when(F.col(IS_OBJECT), per_field).otherwise(F.array(F.lit(NOT_AN_OBJECT)))


def normalize(df: DataFrame, text_col: str = "raw_json", raw_text: tuple[str, ...] = ()) -> DataFrame:
    """Parse, pick, clean and judge every record.

    Keeps the input columns and adds the 25 contract fields, ``errors``
    (array of field names, or ``['record']``) and ``valid``. For each
    rejecting field named in ``raw_text`` it also keeps ``raw_<field>``: the
    raw value when it is JSON text, unchanged. Helper columns are dropped.
    """
    return _judge(parse_records(df, text_col), raw_text)


def normalize_parsed(df: DataFrame, record_col: str, is_object_col: str) -> DataFrame:
    """``normalize`` for records already parsed to variants (``record_col``)
    with their object test (``is_object_col``); the two columns are consumed."""
    parsed = df.withColumnRenamed(record_col, PARSED).withColumnRenamed(is_object_col, IS_OBJECT)
    return _judge(parsed, ())


def _judge(parsed: DataFrame, raw_text: tuple[str, ...]) -> DataFrame:
    out = clean_fields(parsed)
    out = out.withColumn(ERRORS, errors_expr()).withColumn(VALID, F.size(F.col(ERRORS)) == 0)
    out = out.withColumns({
        raw_text_col(n): F.when(V.variant_kind(F.col(raw_col(n))) == V.STRING, F.col(raw_col(n)).cast("string"))
        for n in raw_text
    })
    helpers = [PARSED, IS_OBJECT] + [c for n in S.FIELD_NAMES for c in (raw_col(n), ok_col(n))]
    return out.drop(*[h for h in helpers if h in out.columns])


def canonical_by(normalized: DataFrame, keys: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """Like ``canonical`` for records identified by several columns."""
    cols = [*S.FIELD_NAMES, *keys, *[k for k in keep if k not in keys], VALID]
    return valid_only(dedupe_by_keys(normalized.select(*cols), keys))


def dedupe_by_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per combination of ``keys`` (rows sharing them are copies)."""
    return df.dropDuplicates(list(keys))


def canonical(normalized: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records only, one per ``key``, as the 25 contract fields followed
    by ``key`` and ``keep``.

    Rows sharing ``key`` must be identical copies. The copies are collapsed
    *before* the validity filter: a filter directly above the normalizing
    projections would be pushed down through them and inline every cleaning
    expression into its condition; above the aggregation it stays put.
    """
    cols = dict.fromkeys([*S.FIELD_NAMES, key, *keep, VALID])
    return valid_only(dedupe_by(normalized.select(*cols), key))


def valid_only(df: DataFrame) -> DataFrame:
    """Rows of a judged table that are valid, without the ``valid`` column."""
    return df.filter(F.col(VALID)).drop(VALID)


def dedupe_by(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows sharing a key are identical
    copies. Done after projection so the shuffle carries only needed columns;
    partial aggregation absorbs copies before the shuffle."""
    return df.dropDuplicates([key])
