"""Quality rules on whole documents, with perplexity bands for each language.

Spark counts the character n-grams of the whole corpus. A modified Kneser-Ney
model made from all of them rates how expected each character is after the ones
before it. Tasks hold the most frequent n-grams in memory; the rest of a text's
n-grams are joined with the model. A document whose perplexity lies far outside
what is usual for its language, above (gibberish) or below (boilerplate), is
rejected, as is one that breaks the plain rules on length and repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.staging import staged
from tenderlake.llm.text_blocks import TextBlock, mix, text_blocks, window_hashes, window_starts, word_hashes
from tenderlake.sources.tables import read_table

ORDER = 4
#: Tasks look up this many of the most frequent n-grams in memory; the others, of
#: which none is frequent, are joined. Both ways give the same result.
HELD_NGRAMS = 1_000_000
#: A band reaches this many interquartile ranges beyond the quartiles, and never less
#: than LEAST_REACH (of the natural logarithm: perplexities a tenth higher or lower).
BAND_REACH, LEAST_REACH = 4.0, 0.1
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_BITS = 16


class HashArray:
    """Values by 64-bit key, in arrays sorted by the keys' hashes. The upper bits
    of a hash tell where its neighbours begin, so a search reads a few entries."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        hashes = mix(keys + np.uint64(1))
        order = np.argsort(hashes)
        self.hashes, self.values = np.append(hashes[order], np.uint64(0)), np.append(values[order], 0).astype(np.float32)
        self.bits = max(1, int(np.ceil(np.log2(len(keys) + 1))))
        self.begins = np.searchsorted(hashes[order], np.arange(1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)).astype(np.int32)
        self.reach = int(np.diff(np.append(self.begins, len(keys))).max(initial=1))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, zero where there is none, and where there is none."""
        hashes = mix(keys + np.uint64(1))
        at = self.begins[hashes >> np.uint64(64 - self.bits)]
        values = np.where(self.hashes[at] == hashes, self.values[at], np.float32(0))
        open_ = np.flatnonzero(self.hashes[at] != hashes)
        for step in range(1, self.reach):
            near = np.minimum(at[open_] + step, len(self.hashes) - 1)
            hit = self.hashes[near] == hashes[open_]
            values[open_[hit]] = self.values[near[hit]]
            open_ = open_[~hit]
        return values, open_


def _ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The character n-grams of a block's texts, as numbers with 16 bits for each
    character, and the text of each. Digits count as one character, and so do all
    characters beyond the first 65,535."""
    characters = np.minimum(np.frombuffer(block.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32), 0xFFFF).astype(np.uint64)
    characters[(characters >= 48) & (characters <= 57)] = 48
    begins = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
    at, text = window_starts(begins, ORDER)
    if not len(at):
        return np.zeros(0, np.uint64), text
    packed = np.zeros(len(characters) - ORDER + 1, dtype=np.uint64)
    for i in range(ORDER):
        packed = (packed << np.uint64(_BITS)) | characters[i : i + len(packed)]
    return packed[at], text


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``ngram`` and its ``count`` over the whole texts of all documents. Tasks add
    up their own texts first."""

    def add_up(found):
        keys, counts = (np.concatenate(x) for x in zip(*found))
        keys, which = np.unique(keys, return_inverse=True)
        return [(keys, np.bincount(which, counts, len(keys)).astype(np.int64))]

    def count(batches):
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                found.append(np.unique(_ngrams(block)[0], return_counts=True))
                if len(found) > 8:
                    found = add_up(found)
            if sum(len(keys) for keys, _ in found) > 3_000_000:
                (keys, counts), found = add_up(found)[0], found[:1]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["ngram", "count"])
        keys, counts = add_up(found)[0]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["ngram", "count"])

    return docs.select("text").mapInArrow(count, "ngram bigint, count bigint").groupBy("ngram").agg(F.sum("count").alias("count"))


def _discounts(level: DataFrame) -> list[float]:
    """What is taken off counts of 0, 1, 2, and 3 or more."""
    ones, twos, threes, fours = (max(1, n) for n in level.agg(*[F.count_if(F.col("count") == n) for n in (1, 2, 3, 4)]).first())
    y = ones / (ones + 2 * twos)
    found = [0, 1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
    return np.clip(found, 0.05, [1, 0.95, 1.9, 2.8]).tolist()


def ngram_chances(counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney model of all n-grams in ``counts``: adds
    ``log_chance``, the natural logarithm of the last character's probability after
    the others."""
    levels = [staged(counts, "ngram_counts")]
    for order in range(ORDER - 1, 0, -1):
        shorter = F.col("ngram").bitwiseAND(F.lit((1 << _BITS * order) - 1))
        levels.insert(0, staged(levels[0].groupBy(shorter.alias("ngram")).agg(F.count("*").alias("count")), "ngram_counts"))
    below, lower = F.lit(1.0 / (levels[0].count() + 1)), None
    context = Window.partitionBy(F.shiftrightunsigned("ngram", _BITS))
    for order, level in enumerate(levels, 1):
        discount = F.get(F.array(*map(F.lit, _discounts(level))), F.least("count", F.lit(3)).cast("int"))
        level = level.withColumn("discount", discount).withColumn("total", F.sum("count").over(context)).withColumn("left", F.sum("discount").over(context))
        if lower is not None:
            level = level.withColumn("shorter", F.col("ngram").bitwiseAND(F.lit((1 << _BITS * (order - 1)) - 1))).join(lower, "shorter")
            below = F.col("below")
        chance = (F.col("count") - F.col("discount") + F.col("left") * below) / F.col("total")
        level = level.select("ngram", "count", chance.alias("chance"))
        lower = level.select(F.col("ngram").alias("shorter"), F.col("chance").alias("below"))
    return level.select("ngram", "count", F.log("chance").cast("float").alias("log_chance"))


def text_statistics(block: TextBlock) -> dict[str, np.ndarray]:
    """Per text: words, characters in words, symbols, lines that repeat an earlier
    line, and words inside three-word runs that the text has more than once."""
    data, n = block.data, block.last - block.first
    starts, ends, before = block.words()
    inside = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    word_ends = np.concatenate([[0], np.cumsum(inside[ends] - inside[starts])])
    symbols = np.concatenate([[0], np.cumsum(_IS_SYMBOL[data])])

    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10), block.offsets]))
    line_starts, line_ends = cuts[:-1] + (data[cuts[:-1]] == 10), cuts[1:]
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_text = np.searchsorted(block.offsets, line_starts, side="right") - 1
    lines = np.unique(word_hashes(data, line_starts, line_ends) + mix(line_text.astype(np.uint64)), return_index=True)[1]

    at, text = window_starts(before, 3)
    runs = window_hashes(word_hashes(data, starts, ends), 3)[at] + mix(text.astype(np.uint64)) if len(at) else np.zeros(0, np.uint64)
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    again = at[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(at) else at
    covered = np.zeros(len(starts) + 3, dtype=bool)
    for i in range(3):
        covered[again + i] = True
    covered = np.concatenate([[0], np.cumsum(covered[: len(starts)])])
    return {
        "n_words": np.diff(before), "word_chars": np.diff(word_ends[before]), "n_symbols": np.diff(symbols[block.offsets]),
        "n_dup_lines": np.bincount(line_text, minlength=n) - np.bincount(line_text[lines], minlength=n),
        "n_repeat_words": np.diff(covered[before]),
    }


def judge_documents(docs: DataFrame) -> DataFrame:
    """Judge whole documents (``doc_id``, ``text``, ``lang``) by plain rules and by
    the perplexity of their characters.

    ``base_failed`` marks documents of fewer than 50 words and those of which more
    than half the words lie in repeated three-word runs. ``kept`` are the others
    whose ``log_perplexity`` lies within their language's band, which spans
    ``BAND_REACH`` interquartile ranges on either side of the quartiles over that
    language's documents that pass the plain rules. It is widened to what the same
    rule gives for their distinct texts, so that a text with many copies does not
    shut the others out. A null language is a language
    of its own; null texts count as empty; each row is judged by itself. Other
    columns are not read.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = docs.select("doc_id", "text", "lang")
    chances = staged(ngram_chances(count_ngrams(docs)), "ngram_chances")
    most = chances.orderBy(F.desc("count"), "ngram").limit(HELD_NGRAMS).select("ngram", "log_chance").toArrow()
    held = docs.sparkSession.sparkContext.broadcast(HashArray(most["ngram"].to_numpy().view(np.uint64), most["log_chance"].to_numpy()))

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in (*counts, 'n_ngrams'))}, log_chances: double, others: array<bigint>>")
    def measure(texts: pa.Array) -> pa.Array:
        found: dict[str, list] = {name: [np.zeros(0, np.int64)] for name in (*counts, "n_ngrams")}
        log_chances, others, n_others = [np.zeros(0)], [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
        for block in text_blocks(texts):
            n = block.last - block.first
            for name, values in text_statistics(block).items():
                found[name].append(values)
            ngrams, text = _ngrams(block)
            values, missing = held.value.find(ngrams)
            found["n_ngrams"].append(np.bincount(text, minlength=n))
            log_chances.append(np.bincount(text, values, n))
            others.append(ngrams[missing])
            n_others.append(np.bincount(text[missing], minlength=n))
        ends = np.cumsum(np.concatenate(n_others)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(values).astype(np.int64)) for values in found.values()]
            + [pa.array(np.concatenate(log_chances)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(others).view(np.int64)))],
            names=[*found, "log_chances", "others"])

    looked_up = staged(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", F.xxhash64("text").alias("content"), measure("text").alias("m")).select(
        "row", "doc_id", "lang", "content", "m.*"), "text_measures")
    joined = looked_up.select("row", F.explode("others").alias("ngram")).join(chances, "ngram").groupBy("row").agg(F.sum("log_chance").alias("joined"))
    log_chances = F.col("log_chances") + F.coalesce("joined", F.lit(0.0))
    measured = staged(looked_up.drop("others").join(joined, "row", "left").select(
        "doc_id", "lang", "content", *counts, F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words").alias("base_failed"),
        F.when(F.col("n_ngrams") > 0, -log_chances / F.col("n_ngrams")).alias("log_perplexity")), "perplexity")
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10_000))
    passed = measured.where("not base_failed").select(F.col("lang").alias("language"), "content", "log_perplexity")
    texts = passed.groupBy("language", "content").agg(F.max("log_perplexity").alias("log_perplexity"))
    reach = F.greatest(BAND_REACH * (F.col("q")[1] - F.col("q")[0]), F.lit(LEAST_REACH))
    usual = passed.groupBy("language").agg(quartiles.alias("q")).unionByName(texts.groupBy("language").agg(quartiles.alias("q")))
    bands = usual.groupBy("language").agg(F.min(F.col("q")[0] - reach).alias("lowest"), F.max(F.col("q")[1] + reach).alias("highest"))
    within = F.coalesce(F.col("log_perplexity").between(F.col("lowest"), F.col("highest")), F.lit(False))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("language")), "left").select(
        "doc_id", *counts, "base_failed", (~F.col("base_failed") & within).alias("kept"), "log_perplexity")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules over ``documents``."""
    return judge_documents(read_table(spark, data_dir, "documents"))
