"""Match free-text procurement method names to the fixed list of codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.functions.strings import fold_name

FOLDED = "_folded_name"


def modality_lookup(modalities: DataFrame) -> DataFrame:
    """``(_folded_name, modality_code)`` from the ``modalities`` table. Names are folded: accents removed, lower case, hyphens
    as spaces, white space collapsed and trimmed."""
    return modalities.select(fold_name(F.col("modality_name")).alias(FOLDED), F.col("modality_code"))


def with_modality_code(df: DataFrame, name_col: str, modalities: DataFrame, out_col: str = "modality_code") -> DataFrame:
    """Add ``out_col``: the code whose folded name equals the folded
    ``name_col``; null when nothing matches or the name is null."""
    lookup = modality_lookup(modalities).withColumnRenamed("modality_code", out_col)
    keyed = df.withColumn(FOLDED, fold_name(F.col(name_col)))
    return keyed.join(lookup, on=FOLDED, how="left").drop(FOLDED)
