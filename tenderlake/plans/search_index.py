"""A full-text index over the descriptions of stored contracts.

The index has a row for each word of each contract, with the word's weight for that
contract (BM25): rare words weigh more, and so do words that make up more of a short
description. It is sorted by word, so that a search reads only the parts of the files
that hold its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.functions.strings import remove_accents
from tenderlake.plans.batches import read_store
from tenderlake.session import materialize, new_output_dir

#: How soon repeats of a word stop to count, and how much long descriptions are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """The words of a text: runs of letters and decimal digits, without accents and in
    lower case."""
    return F.regexp_extract_all(F.lower(remove_accents(text)), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))


def weigh_words(texts: DataFrame) -> DataFrame:
    """``word``, ``id``, ``occurrences`` and ``weight`` of every word of ``texts``
    (``id``, ``text``). Texts without words count nowhere."""
    worded = texts.select("id", words_of(F.col("text")).alias("words")).withColumn("length", F.size("words"))
    counted = materialize(worded.select("id", "length", F.explode("words").alias("word")).groupBy("word", "id", "length").agg(
        F.count("*").alias("occurrences")), "word_counts")
    total = counted.agg(F.count_distinct("id").alias("texts"), F.sum("occurrences").alias("words")).first()
    texts_with = counted.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (total["texts"] - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    mean_length = (total["words"] or 0) / max(total["texts"], 1)
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(float(mean_length)))
    weight = rarity * F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + held_back)
    return counted.join(texts_with, "word").select("word", "id", "occurrences", weight.alias("weight"))


def search(index: DataFrame, text: str, limit: int = 20) -> DataFrame:
    """The ``limit`` contracts that match the words of ``text`` best, as ``id`` and
    ``rank``."""
    words = [r[0] for r in index.sparkSession.range(1).select(F.explode(F.array_distinct(words_of(F.lit(text))))).collect()]
    found = index.filter(F.col("word").isin(words)).groupBy("id").agg(F.sum("weight").alias("rank"))
    return found.orderBy(F.desc("rank"), "id").limit(limit)


def build_contract_search_index(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Write the index over ``contracts_store`` and return it as read back."""
    weighed = weigh_words(read_store(spark, data_dir).select("id", F.col("objeto").alias("text")))
    target = location or new_output_dir(spark, "search_index")
    weighed.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(target)
    return spark.read.schema(weighed.schema).parquet(target)
