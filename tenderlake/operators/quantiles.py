"""Exact nearest-rank quantiles per group, without gathering a group in one task.

For a group of ``n`` values the nearest-rank ``q`` quantile is the value at
rank ``k = ceil(q * n)`` in ascending order. A first pass runs
``percentile_approx`` (bounded memory, rank error at most ``n / accuracy``)
at ``q - 2/accuracy`` and ``q + 2/accuracy``: the two values it returns
bracket rank ``k``. A second pass counts the values below the bracket and
gathers only the distinct values inside it with their counts, about
``4 n / accuracy`` rows per group whatever the group's size, and picks the
value where the cumulative count reaches ``k``.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 100_000


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per ``group`` value (null is a group of its own): ``n``, the number of
    non-null values, and one column per quantile in ``names``."""
    rows = df.select(F.col(group).alias("_g"), F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    margin = 2.0 / accuracy
    probes = [p for q in quantiles for p in (max(q - margin, 0.0), min(q + margin, 1.0))]
    stats = rows.groupBy("_g").agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", probes, accuracy).alias("_b"))

    fracs = [Fraction(q).limit_denominator(1_000_000) for q in quantiles]
    ranks = [F.expr(f"greatest(1, (_n * {f.numerator} + {f.denominator - 1}) div {f.denominator})") for f in fracs]
    bracket = stats.select("_g", "_n", *[F.col("_b")[2 * i].alias(f"_lo{i}") for i in range(len(quantiles))],
                           *[F.col("_b")[2 * i + 1].alias(f"_hi{i}") for i in range(len(quantiles))],
                           *[r.alias(f"_k{i}") for i, r in enumerate(ranks)])
    joined = rows.join(bracket.withColumnRenamed("_g", "_g_b"), F.col("_g").eqNullSafe(F.col("_g_b"))).drop("_g_b")

    below = joined.groupBy("_g").agg(
        *[F.count_if(F.col("_v") < F.col(f"_lo{i}")).alias(f"_below{i}") for i in range(len(quantiles))])
    in_band = F.array_compact(F.array(*[
        F.when(F.col("_v").between(F.col(f"_lo{i}"), F.col(f"_hi{i}")), F.lit(i)) for i in range(len(quantiles))]))
    band = (
        joined.select("_g", "_v", F.explode(in_band).alias("_q"))
        .groupBy("_g", "_q", "_v").agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("_g", "_q").agg(F.sort_array(F.collect_list(F.struct("_v", "_c"))).alias("_band"))
    )
    below = below.withColumnRenamed("_g", "_g_below")
    ks = bracket.select(F.col("_g").alias("_g_k"), *[f"_k{i}" for i in range(len(quantiles))])
    picked = (band.join(below, F.col("_g").eqNullSafe(F.col("_g_below")))
              .join(ks, F.col("_g").eqNullSafe(F.col("_g_k"))).drop("_g_below", "_g_k"))
    need = F.coalesce(*[F.when(F.col("_q") == i, F.col(f"_k{i}") - F.col(f"_below{i}"))
                        for i in range(len(quantiles))])
    start = F.struct(F.lit(0).cast("long").alias("cum"), F.lit(None).cast("double").alias("ans"))
    walk = F.aggregate(
        "_band", start,
        lambda acc, x: F.struct(
            (acc["cum"] + x["_c"]).alias("cum"),
            F.when(acc["ans"].isNull() & (acc["cum"] + x["_c"] >= need), x["_v"]).otherwise(acc["ans"]).alias("ans"),
        ),
    )
    answers = picked.select("_g", "_q", walk["ans"].alias("_ans"))
    wide = answers.groupBy("_g").agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_ans"))).alias(names[i]) for i in range(len(quantiles))])
    wide = wide.withColumnRenamed("_g", "_g_wide")
    out = bracket.select("_g", "_n").join(wide, F.col("_g").eqNullSafe(F.col("_g_wide")), "left")
    return out.select(F.col("_g").alias(group), F.col("_n").alias("n"), *names)
