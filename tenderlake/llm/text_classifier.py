"""Linear text classifiers over n-gram indicators scaled by naive Bayes ratios.

An n-gram that a text holds counts as the logarithm of how much more often texts
of one class hold it than texts of the other. A hinge-loss linear model is fitted
on these values by dual coordinate descent, over a bounded sample of labelled
texts; scoring is one pass over every whole text with a table of fixed size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.text_blocks import LOWER, TextBlock, mix, text_blocks, window_hashes, window_starts, word_hashes
from tenderlake.sources.tables import read_table

FEATURE_BITS = 20
_SHIFT = np.uint64(64 - FEATURE_BITS)

#: Gives, for a block, the text and the hashed n-gram of each occurrence.
Ngrams = Callable[[TextBlock], tuple[np.ndarray, np.ndarray]]


@dataclass
class LinearModel:
    """``scale`` holds each feature's naive Bayes ratio, zero where it says
    little; a text's margin is the sum of its features' scaled weights, divided by
    the length of its vector, plus ``bias``."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, rows: np.ndarray, features: np.ndarray, n_texts: int) -> np.ndarray:
        """From distinct pairs of text and feature."""
        x = self.scale[features].astype(np.float64)
        length = np.sqrt(np.bincount(rows, x * x, n_texts))
        return np.bincount(rows, x * self.weights[features], n_texts) / np.maximum(length, 1e-9) + self.bias


def _distinct(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((rows.astype(np.int64) << FEATURE_BITS) | features)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def _dual_coordinate_descent(rows, features, values, positive, passes: int = 20, cost: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model of texts given by their feature
    values, sorted by text. Both classes weigh the same in total."""
    n, ends = len(positive), np.searchsorted(rows, np.arange(len(positive) + 1))
    weights, bias, dual = np.zeros(1 << FEATURE_BITS), 0.0, np.zeros(n)
    side = np.where(positive, 1.0, -1.0)
    share = positive.mean()
    most = np.where(positive, cost / 2 / share, cost / 2 / (1 - share))
    curve = np.bincount(rows, values * values, n) + 1
    order = np.random.default_rng(1)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(n):
            span = slice(ends[i], ends[i + 1])
            at, x = features[span], values[span]
            slope = side[i] * (weights[at] @ x + bias) - 1
            step = min(max(dual[i] - slope / curve[i], 0.0), most[i]) - dual[i]
            if step:
                weights[at] += step * side[i] * x
                bias += step * side[i]
                dual[i] += step
                largest = max(largest, abs(step))
        if largest < 1e-3 * cost:
            break
    return weights, bias


def fit(texts: list[np.ndarray], positive: np.ndarray, min_texts: int = 3, min_errors: float = 3.0) -> LinearModel:
    """A model from the distinct features of each text and its class. Features of fewer than ``min_texts`` texts, or whose shares of
    the classes differ by less than ``min_errors`` standard errors, are left out.
    Without texts of both classes every margin is zero."""
    size = 1 << FEATURE_BITS
    if positive.all() or not positive.any():
        return LinearModel(np.zeros(size, np.float32), np.zeros(size, np.float32), 0.0)
    ones, zeros = positive.sum(), (~positive).sum()
    with_it, without = np.zeros(size), np.zeros(size)
    for features, one in zip(texts, positive):
        (with_it if one else without)[features] += 1
    scale = np.log((with_it + 1) / (ones + 2)) - np.log((without + 1) / (zeros + 2))
    share = (with_it + without + 1) / (ones + zeros + 2)
    errors = np.abs(with_it / ones - without / zeros) / np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros))
    scale[(with_it + without < min_texts) | (errors < min_errors)] = 0
    held = [features[scale[features] != 0] for features in texts]
    rows, features = np.repeat(np.arange(len(held)), [len(x) for x in held]), np.concatenate(held)
    x = scale[features]
    x = x / np.maximum(np.sqrt(np.bincount(rows, x * x, len(positive))), 1e-9)[rows]
    weights, bias = _dual_coordinate_descent(rows, features, x, positive)
    return LinearModel(scale.astype(np.float32), weights.astype(np.float32), float(bias))


def train(docs: DataFrame, labels: DataFrame, ngrams: Ngrams, max_per_class: int = 3000) -> LinearModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) with the 0/1 ``label`` that
    ``labels`` gives their ids. At most ``max_per_class`` labelled ids of each
    class are used, those with the smallest hashes; their n-grams are made by
    tasks and the model is fitted on the driver."""

    def featurize(batches):
        for batch in batches:
            found = []
            for block in text_blocks(batch.column(0)):
                rows, features = _distinct(*ngrams(block))
                ends = np.searchsorted(rows, np.arange(block.last - block.first + 1))
                found += [features[a:b].astype(np.int32).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["features", "label"])

    known = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    sample = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class) for label in (0, 1)]
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id")
    texts = chosen.select("text", "label").mapInArrow(featurize, "features binary, label int").collect()
    return fit([np.frombuffer(text.features, np.int32) for text in texts], np.array([text.label == 1 for text in texts], dtype=bool))


def score(spark: SparkSession, model: LinearModel, ngrams: Ngrams, text: Column) -> Column:
    """The model's score of a text between 0 and 1, 0.5 on the dividing plane.
    Null and empty texts get the score of a text without any known n-gram."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        model, found = shared.value, [np.zeros(0)]
        for block in text_blocks(texts):
            rows, features = ngrams(block)
            telling = model.scale[features] != 0
            found.append(model.margins(*_distinct(rows[telling], features[telling]), block.last - block.first))
        return pa.array(1 / (1 + np.exp(-3 * np.concatenate(found))))

    return scores(text)


def word_shape_ngrams(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one to three words by what they look like: capitals, characters
    other than letters, the last character, and whether a word repeats the one
    before it; and single words in lower case."""
    data = block.data
    starts, ends, before = block.words()
    capital = np.concatenate([[0], np.cumsum((data >= 65) & (data <= 90), dtype=np.int32)])
    letter = np.concatenate([[0], np.cumsum((LOWER[data] >= 97) & (LOWER[data] <= 122) | (data >= 128), dtype=np.int32)])
    last = data[ends - 1] if len(ends) else data[:0]
    last = np.where(last >= 128, 97, np.where((LOWER[last] >= 97) & (LOWER[last] <= 122), last & 0x60, last)).astype(np.int64)
    words = word_hashes(LOWER[data], starts, ends)
    again = np.zeros(len(words), dtype=np.int64)
    again[1:] = words[1:] == words[:-1]
    again[before[:-1][np.diff(before) > 0]] = 0
    others = np.minimum(ends - starts - (letter[ends] - letter[starts]), 4)
    shapes = mix((((np.minimum(capital[ends] - capital[starts], 3) * 5 + others) * 256 + last) * 2 + again + 1).astype(np.uint64))
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    rows, grams = [text, text], [words, shapes]
    for size in (2, 3):
        at, owner = window_starts(before, size)
        rows.append(owner)
        grams.append(window_hashes(shapes, size)[at] if len(at) else words[:0])
    return np.concatenate(rows), (np.concatenate(grams) >> _SHIFT).astype(np.int64)


def character_ngrams(block: TextBlock, size: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Every ``size`` consecutive characters, with A-Z in lower case."""
    characters = np.frombuffer(LOWER[block.data].tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])[block.offsets]
    at, text = window_starts(begins, size)
    if not len(at):
        return at, at
    grams = np.zeros(len(characters) - size + 1, dtype=np.uint64)
    for i in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + characters[i : len(characters) - size + 1 + i]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return text, (grams[at] >> _SHIFT).astype(np.int64)


def _held_out(doc_id: Column, folds: int, fold: int) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def classify(docs: DataFrame, labels: DataFrame, ngrams: Ngrams, folds: int, fold: int) -> DataFrame:
    """Score every row of ``docs`` by a model that has seen no label of the held-out
    fold, the ids whose checksum modulo ``folds`` is ``fold``.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score
    of 0.5 on), one row per input row. Labels other than 0 and 1 and labels
    without a text are ignored; an id labelled twice counts as 1 if either is."""
    model = train(docs, labels.where(~_held_out(F.col("doc_id"), folds, fold)), ngrams)
    return (docs.select("doc_id", _held_out(F.col("doc_id"), folds, fold).alias("held_out"),
                        score(docs.sparkSession, model, ngrams, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of ``documents``, from word shapes, as ``labels`` mark it."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return classify(read_table(spark, data_dir, "documents"), labels, word_shape_ngrams, folds=3, fold=1)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of ``documents``, from character runs, as ``labels`` mark it."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return classify(read_table(spark, data_dir, "documents"), labels, character_ngrams, folds=5, fold=0)
