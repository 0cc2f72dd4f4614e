"""Turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on every document that the one
before it kept, and returns a DataFrame. Run it with ``run(spark, sf_dir)``, where
``sf_dir`` holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.packing import pack_sequences
from tenderlake.llm.repeated_passages import cut_repeated_passages
from tenderlake.llm.secret_scan import redact_secrets
from tenderlake.llm.shingle_join import one_of_each_group
from tenderlake.llm.staging import staged
from tenderlake.llm.text_classifier import score, train, word_shape_ngrams
from tenderlake.sources.tables import read_table


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and character counts that fit its texts."""
    return changed.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` scores 0.5 or more."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(docs, labels, word_shape_ngrams)
    return docs.where(score(spark, model, word_shape_ngrams, F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is linked by five-word shingles at least 80 % alike."""
    return one_of_each_group(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 20-word passages that occur earlier in the corpus."""
    return _like(cut_repeated_passages(docs), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of each secret."""
    return _like(redact_secrets(docs), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences in which each document, or part of one, is placed."""
    return pack_sequences(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_passages),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and reread."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
