"""Finds credentials in texts, with built-in Spark functions only.

Three patterns catch values that are assigned to a telling name, access keys and
long hexadecimal strings. Other unbroken strings are judged by the Shannon entropy
of a window that slides over them: character counts are updated by the character
that enters and the one that leaves, and the highest entropy is held against a
limit for the string's character class. Strings that an allow-list knows to be
harmless are left alone. The time for a string grows with its length only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{16,})"
HEX = r"([0-9a-f]{24,})"
UNBROKEN = r"(?<![A-Za-z0-9+/=_-])([A-Za-z0-9+/=_-]{20,})"

WINDOW = 20
#: Least entropy in bits per character, by the characters a string is made of: the
#: first class that fits counts. Letters alone have to look more random than others,
#: since words do not.
CLASSES = (
    (r"^[0-9A-Fa-f]+$", 3.0),
    (r"^([a-z_-]+|[A-Z_-]+)$", 3.8),
    (r"^[A-Za-z_-]+$", 3.9),
    (r"^([0-9a-z_-]+|[0-9A-Z_-]+)$", 3.5),
    (r"", 3.8),
)

#: Harmless strings: UUIDs, digits with separators, and names or paths whose parts
#: are words, in one case or capitalised, or numbers; a number may end a word.
UUID = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"
DIGITS = r"^[0-9+/=_-]+$"
SEPARATORS, WORD = r"[+/=_-]+", r"^([A-Za-z]?[a-z]{0,18}|[A-Z]{0,18})[0-9]{0,4}$"

RUN = 256
_SPANS = "array<struct<start: int, kind: int, end: int>>"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` repeats it or
    reads it inside a loop over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _matches(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """Spans of the pattern's matches, found by the lengths of what lies between
    them. ``keep`` judges the first group of each. Texts with very many matches are
    walked in runs of ``RUN`` matches, since a list is copied whenever it grows."""
    found, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    between = F.split(text, pattern, -1)
    pieces = F.arrays_zip(between.alias("gap"), found.alias("hit"), values.alias("value"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["hit"])
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        real = piece["hit"].isNotNull() if keep is None else piece["hit"].isNotNull() & keep(piece["value"])
        return F.struct(F.coalesce(end, start).alias("at"), F.when(real, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def length(run: Column) -> Column:
        return F.aggregate(run, F.lit(0), lambda total, p: total + F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0)))

    def spans_of(runs: Column) -> Column:
        begins = F.aggregate(runs, F.array(F.lit(0)), lambda ends, run: F.concat(ends, F.array(F.element_at(ends, -1) + length(run))))
        return F.flatten(F.transform(F.arrays_zip(runs.alias("run"), F.slice(begins, F.lit(1), F.size(runs)).alias("at")), lambda r: F.aggregate(
            r["run"], F.struct(r["at"].alias("at"), F.array().cast(_SPANS).alias("spans")), add, lambda state: state["spans"])))

    runs = _once(pieces, lambda p: F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / RUN).cast("int")), lambda i: F.slice(p, i * RUN + 1, F.lit(RUN))))
    return F.when(text.rlike(pattern), _once(runs, spans_of)).otherwise(F.array().cast(_SPANS))


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window``
    consecutive ASCII characters of ``string``."""
    weight = F.array(F.lit(0.0), *[F.lit(n * math.log2(n)) for n in range(1, window + 2)])
    # The counts are a text with a character for each ASCII code, "0" for a count of 0.
    # ``sum`` is of the window before the step; ``least`` of the full ones before that.
    start = F.struct(F.lit("0" * 128).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"))

    def held(counts: Column, code: Column) -> Column:
        return F.ascii(F.substring(counts, code + 1, F.lit(1))) - 48

    def put(counts: Column, code: Column, count: Column) -> Column:
        return F.overlay(counts, F.char(count + 48), code + 1, F.lit(1))

    def slide(state: Column, step: Column) -> Column:
        counts, enters, leaves = state["counts"], step["enters"], step["leaves"]
        more, less = held(counts, enters) + 1, held(counts, leaves) - 1
        grown = put(counts, enters, more)
        rise = F.get(weight, more) - F.get(weight, more - 1)
        same = enters.eqNullSafe(leaves)
        return F.struct(
            F.when(same, counts).when(leaves.isNull(), grown).otherwise(put(grown, leaves, less)).alias("counts"),
            (state["sum"] + F.when(same, 0.0).when(leaves.isNull(), rise).otherwise(rise + F.get(weight, less) - F.get(weight, less + 1))).alias("sum"),
            F.when(leaves.isNull(), state["least"]).otherwise(F.least(state["least"], state["sum"])).alias("least"))

    def steps(codes: Column) -> Column:
        left = F.concat(F.array_repeat(F.lit(None).cast("int"), window), F.slice(codes, F.lit(1), F.greatest(F.size(codes) - window, F.lit(0))))
        return F.arrays_zip(codes.alias("enters"), left.alias("leaves"))

    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    least = _once(codes, lambda c: F.aggregate(steps(c), start, slide, lambda state: F.least(state["least"], state["sum"])))
    return F.lit(math.log2(window)) - least / window


def _random_looking(string: Column) -> Column:
    words = F.forall(F.split(string, SEPARATORS), lambda part: part.rlike(WORD))
    limit = F.coalesce(*[F.when(string.rlike(characters), bits) for characters, bits in CLASSES])
    return F.when(string.rlike(UUID) | string.rlike(DIGITS) | words, False).otherwise(highest_entropy(string) >= limit)


def secret_spans(text: Column) -> Column:
    """Every secret in a text as an array of ``start``, ``kind`` (its place in
    KINDS) and ``end``, in code points, end exclusive, sorted by start and kind.
    Matches of one kind never overlap; those of different kinds may. Null and
    empty texts have none."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(
        _matches(text, ASSIGN, "assign", lambda value: F.length(value) >= 6),
        _matches(text, ACCESS, "access"),
        _matches(text, HEX, "hex"),
        _matches(text, UNBROKEN, "entropy", _random_looking)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch that spans cover replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        piece = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        done = F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(state["done"], piece, F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), done.alias("done"))

    cleaned = F.aggregate(spans, start, cut, lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in their texts replaced by a mark. All rows and
    columns stay; null texts stay null."""
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    text = F.col(f"c{names.index(text_col)}")
    rows = rows.withColumn("spans", secret_spans(text))
    return rows.select(*[(redact(text, F.col("spans")) if n == text_col else F.col(f"c{i}")).alias(n) for i, n in enumerate(names)])


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in ``documents``: counts of the pattern kinds, a digest of their
    spans, and the spans of all kinds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    kinds = F.col("found.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    base = F.filter("found", lambda s: s["kind"] < 3)
    return docs.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
