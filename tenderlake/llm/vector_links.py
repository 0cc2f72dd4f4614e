"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations are learned, each from another start, that turn vectors into balanced
binary codes with little loss. Each code is cut into chunks, and a table per chunk
lists the vectors by its bits. Two vectors are candidates if they share a chunk and
their codes differ in few bits; candidates are then compared by the cosine of the
original vectors. Chunks get longer with the logarithm of the number of vectors, so
that a table's buckets stay small, and there are as many tables as it takes to find
links at the limit. Vectors of each dimension have rotations and tables of their own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.components import connected_components
from tenderlake.llm.staging import staged
from tenderlake.sources.tables import read_table

#: A dimension's rotations are learned on this many vectors at most; all are indexed.
MAX_SAMPLE = 10_000
CODE_BITS = 64
#: Largest expected share of links at the limit that no table shows.
MAX_MISSED = 0.02
#: Codes that go with each table entry, to drop candidates before their vectors are read.
SKETCHES = 2
#: Largest share of differing bits; near-duplicates at a cosine of 0.93 differ in 12 %.
MAX_DIFFERING = 0.25


def learn_rotation(vectors: np.ndarray, bits: int, seed: int, rounds: int = 20) -> np.ndarray:
    """A projection of centred unit vectors to ``bits`` values whose signs keep as
    much of them as possible, by turns fixing the codes and the rotation."""
    _, _, axes = np.linalg.svd(vectors, full_matrices=False)
    axes = axes[:bits].T
    flat = (vectors @ axes).astype(np.float32)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(axes.shape[1],) * 2))[0].astype(np.float32)
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.copysign(np.float32(1), flat @ rotation).T @ flat)
        rotation = (left @ right).T
    return axes @ rotation


def _unit(vectors: np.ndarray) -> np.ndarray:
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    vectors = vectors / scale
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def _table_layout(vectors: int, size: int, least: float) -> tuple[int, int, int]:
    """Bits of a chunk, chunks of a code, and tables needed for vectors of dimension
    ``size``. Each bit of two vectors' codes differs with a chance of their angle
    over pi."""
    width = min(size, CODE_BITS, max(vectors, 2).bit_length() + 1)
    shared = (1 - math.acos(least) / math.pi) ** width
    return width, min(size, CODE_BITS) // width, math.ceil(math.log(MAX_MISSED) / math.log(1 - shared))


def _rotations(vectors: DataFrame, codes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The middle of vectors of one dimension, and as many rotations as ``codes``. So
    few vectors that a code has a bit for each need none: all are compared."""
    sample = vectors.orderBy(F.xxhash64("key"), "key").limit(MAX_SAMPLE).select("vector").toArrow()["vector"].combine_chunks()
    sample = _unit(_matrix(sample.chunk(0) if isinstance(sample, pa.ChunkedArray) else sample))
    middle = sample.mean(axis=0)
    return middle, [learn_rotation(sample - middle, min(CODE_BITS, sample.shape[1]), seed) for seed in range(codes)] if len(sample) > CODE_BITS else []


def _candidates(nodes: DataFrame, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of node keys that share a bucket and have similar codes."""
    counts = {r["size"]: r["count"] for r in nodes.groupBy("size").count().collect()}
    layouts = {size: _table_layout(sum(counts.values()), size, least) for size in counts}
    learned = nodes.sparkSession.sparkContext.broadcast(
        {size: _rotations(nodes.where(F.col("size") == size), max(SKETCHES, -(-tables // chunks))) for size, (_, chunks, tables) in layouts.items()})

    @F.arrow_udf("struct<codes: array<bigint>, buckets: array<bigint>>")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), SKETCHES), dtype=np.int64)
        buckets: list = [[0]] * len(vectors)
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            middle, turns = learned.value[int(size)]
            width, chunks, tables = layouts[int(size)]
            units = _unit(_matrix(vectors.take(pa.array(rows)))) - middle
            found = []
            for i, turn in enumerate(turns):
                signs = np.zeros((len(rows), 64), dtype=bool)
                signs[:, : turn.shape[1]] = units @ turn >= 0
                code = np.packbits(signs, axis=1, bitorder="little").view(np.uint64)[:, 0]
                if i < SKETCHES:
                    codes[rows, i] = code.view(np.int64)
                found += [(code >> np.uint64(k * width)) & np.uint64(2**width - 1) for k in range(chunks)]
            if found:
                for row, values in zip(rows.tolist(), np.stack(found[:tables], axis=1).view(np.int64)):
                    buckets[row] = values
        return pa.StructArray.from_arrays(
            [pa.array(list(codes), pa.list_(pa.int64())), pa.array(buckets, pa.list_(pa.int64()))], names=["codes", "buckets"])

    coded = nodes.select("key", "label", "size", encode("vector").alias("c"))
    entries = coded.select("key", "label", "size", "c.codes", F.posexplode("c.buckets").alias("table", "bucket"))
    others = entries.select(F.col("key").alias("b"), "label", "size", F.col("codes").alias("codes_b"), "table", "bucket")
    differing = " + ".join(f"bit_count(codes[{i}] ^ codes_b[{i}])" for i in range(SKETCHES))
    return (entries.withColumnRenamed("key", "a").join(others, ["label", "size", "table", "bucket"]).where("a < b")
            .where(F.expr(differing) <= MAX_DIFFERING * SKETCHES * F.least("size", F.lit(CODE_BITS))).select("a", "b").distinct())


def _pairs(nodes: DataFrame, least: float) -> DataFrame:
    """Pairs ``a`` < ``b`` of node keys with a cosine of ``least`` or more."""
    def dot(x: str, y: str):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    vectors = nodes.select("key", F.col("vector").cast("array<double>").alias("vector")).withColumn("norm", F.sqrt(dot("vector", "vector")))
    ends = [vectors.select(F.col("key").alias(e), F.col("vector").alias(f"v{e}"), F.col("norm").alias(f"n{e}")) for e in ("a", "b")]
    cosine = dot("va", "vb") / F.col("na") / F.col("nb")
    return _candidates(nodes, least).join(ends[0], "a").join(ends[1], "b").where(cosine >= least).select("a", "b")


def link_vectors(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """Link the embeddings of equal ``label`` and dimension whose cosine is ``least``
    or more.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``. Returns, per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` that links lead to, itself included) and ``kept`` (whether
    that is its own). Every link returned is exact; the index may miss a few close
    to the limit. Equal vectors are compared once and counted as often as they
    occur. Null, empty and zero vectors, those with null or non-finite components,
    and rows without id or label link with nothing. Repeated rows are one vector. Other columns are not read.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    sound = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    valid = rows.where("vec_id is not null and label is not null").where(sound)
    content = [F.xxhash64("embedding").alias("hash"), F.xxhash64(F.lit(1), "embedding").alias("check")]
    valid = valid.select("vec_id", "label", *content, "embedding")
    same = ["label", "hash", "check"]
    members = valid.groupBy("vec_id", *same).agg(F.any_value("embedding").alias("embedding"))
    nodes = staged(members.groupBy(*same).agg(
        F.min("vec_id").alias("key"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector")).withColumn(
            "size", F.size("vector")), "vector_nodes")

    links = staged(_pairs(nodes, least), "vector_links")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    others = both.join(nodes.select(F.col("key").alias("b"), "copies"), "b").groupBy("a").agg(F.sum("copies").alias("others"))
    found = (nodes.select(*same, "key", "copies").join(others.withColumnRenamed("a", "key"), "key", "left")
             .join(connected_components(links).withColumnRenamed("node", "key"), "key", "left")
             .select(*same, (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "key").alias("found")))
    linkable = F.expr(f"vec_id is not null and {sound}")
    marked = rows.select("vec_id", F.when(linkable, F.col("label")).alias("label"), *content)
    component = F.coalesce("found", "vec_id")
    return marked.join(found, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among ``embeddings``."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
