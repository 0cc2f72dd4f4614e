"""Exact Jaccard self-join of documents by their word shingles.

Every distinct shingle set is entered, under its rarest shingles only, into an
index with one list per shingle. Two sets can reach the threshold only if they
meet in such a list, at positions that leave enough shingles to come. Lists are cut
into blocks of sets of similar size. A set's size and its position in the list tell
which blocks can hold partners; it skips all others. The sets that remain are not
all compared with each other: a set that proves highly similar to another takes over
what that one's comparisons have shown, so only pairs that are not yet connected are
computed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.components import connected_components
from tenderlake.llm.staging import staged
from tenderlake.llm.text_blocks import LOWER, mix, text_blocks, window_hashes, word_hashes
from tenderlake.sources.tables import read_table

#: The frequency table has 2 ** 20 counters of 4 bytes, whatever the input's size.
COUNTER_BITS = 20
_SHIFT = np.uint64(64 - COUNTER_BITS)
_COUNTER_TOP = 2**32 - 1
#: Bits, in 64-bit parts, of the parity sketch that bounds how much sets differ.
PARITY_PARTS = 16
#: The sizes of sets in one block of a list differ by less than this factor.
BLOCK_STEP = 1.25
#: Comparing the sets of a list longer than this is shared out among several tasks.
LIST_PART = 50_000
#: Rows without an id get keys from here on, made from their text.
NAMELESS = 2**62


def _shingles(texts: pa.Array, width: int):
    """Yields for each text its word shingles' hashes, repeats included."""
    for block in text_blocks(texts):
        data = LOWER[block.data]
        starts, ends, before = block.words()
        words = word_hashes(data, starts, ends)
        windows = window_hashes(words, width)
        for low, high in zip(before[:-1].tolist(), before[1:].tolist()):
            if high - low >= width:
                yield windows[low : high - width + 1]
            elif high > low:
                yield window_hashes(words[low:high], high - low) + np.uint64(high - low)
            else:
                yield words[:0]


def _shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How often the corpus uses the shingles of each counter. Tasks send one
    table of fixed size each, and these are added up in a tree of tasks."""

    def count(batches):
        total = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
        for batch in batches:
            held: list[np.ndarray] = []
            size = 0
            for hashes in _shingles(batch.column(0), width):
                held.append(hashes)
                size += len(hashes)
                if size > 500_000:
                    total += np.bincount((np.concatenate(held) >> _SHIFT).astype(np.int64), minlength=len(total))
                    held, size = [], 0
            if held:
                total += np.bincount((np.concatenate(held) >> _SHIFT).astype(np.int64), minlength=len(total))
        packed = np.minimum(total, _COUNTER_TOP).astype(np.uint32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], names=["counts"])

    def add(left: bytes, right: bytes) -> bytes:
        total = np.frombuffer(left, np.uint32).astype(np.int64) + np.frombuffer(right, np.uint32)
        return np.minimum(total, _COUNTER_TOP).astype(np.uint32).tobytes()

    tables = docs.select("text").mapInArrow(count, "counts binary").rdd.map(lambda row: bytes(row[0]))
    return np.frombuffer(tables.treeAggregate(bytes(4 << COUNTER_BITS), add, add, depth=3), np.uint32)


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and id of its shingle set, and the shingles under which
    the index lists it, rarest first. Rarity only orders shingles, so counters
    that several shingles share cost time, never a result."""
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, width))

    @F.arrow_udf("struct<n_shingles: bigint, set_id: bigint, listed: array<bigint>, parity: array<bigint>>")
    def describe(texts: pa.Array) -> pa.Array:
        rarity, sizes, ids, listed, parity = counts.value, [], [], [], []
        for hashes in _shingles(texts, width):
            hashes = np.unique(hashes)
            uses = rarity[(hashes >> _SHIFT).astype(np.int64)]
            needed = -(-percent * len(hashes) // 100)
            order = np.argsort(uses, kind="stable")[: len(hashes) - needed + 1]
            sizes.append(len(hashes))
            odd = np.bincount((hashes % np.uint64(64 * PARITY_PARTS)).astype(np.int64), minlength=64 * PARITY_PARTS) & 1
            parity.append(np.packbits(odd.astype(bool)).view(np.int64))
            ids.append(int(mix(mix(hashes).sum(keepdims=True) + np.uint64(len(hashes)))[0].astype(np.int64)))
            listed.append(hashes[order])
        ends = np.concatenate([[0], np.cumsum([len(x) for x in listed])]).astype(np.int32)
        values = np.concatenate(listed).view(np.int64) if listed else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
             pa.array(parity, pa.list_(pa.int64()))], names=["n_shingles", "set_id", "listed", "parity"])

    return docs.select("doc_id", "key", describe("text").alias("s")).select("doc_id", "key", "s.*")


def _can_reach(percent: int, n: str, at: str, other_n: str, other_at: str) -> Column:
    """Whether two sets that meet at these positions of their ordered shingles
    can still share enough: the shared one plus all that follow in either."""
    return F.expr(f"(100 + {percent}) * least({n} - {at}, {other_n} - {other_at})"
                  f" >= {percent} * ({n} + {other_n})")


def _block(n: Column) -> Column:
    """The block that lists sets of size ``n``; it never falls as ``n`` grows."""
    return F.floor(F.log(n) / math.log(BLOCK_STEP)).cast("int")


def _blocks_in_reach(percent: int, n: str, at: str) -> Column:
    """The blocks that can hold partners of a set of size ``n`` which has a list's
    shingle at position ``at``. The later the position, the smaller a partner must be."""
    smallest = F.expr(f"{percent} * {n} / 100")
    largest = F.expr(f"(100 + {percent}) * ({n} - {at}) / {percent} - {n}")
    return F.sequence(_block(F.greatest(smallest - 0.5, F.lit(0.5))), _block(F.greatest(smallest, largest) + 0.5))


def _may_reach(percent: int, left: str, right: str) -> Column:
    """Whether two sets' parity sketches differ in few enough bits. A bit tells if
    an odd number of shingles fall on it, so sets that differ in k shingles differ
    in at most k bits."""
    bits = " + ".join(f"bit_count({left}.parity[{i}] ^ {right}.parity[{i}])" for i in range(PARITY_PARTS))
    return F.expr(f"(100 + {percent}) * ({bits}) <= (100 - {percent}) * ({left}.n + {right}.n)")


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of document keys whose whole sets reach the threshold."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(_shingles(left, width), _shingles(right, width)):
            x, y = np.unique(x), np.unique(y)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            found.append((100 + percent) * shared >= percent * (len(x) + len(y)))
        return pa.array(found, pa.bool_())

    left = docs.select(F.col("key").alias("a"), F.col("text").alias("left"))
    right = docs.select(F.col("key").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")


def _key(doc_id: Column, text: Column) -> Column:
    """A document's id, or a key from NAMELESS on, made from its text, if it has none."""
    nameless = F.xxhash64(text).bitwiseAND(F.lit(NAMELESS - 1)).bitwiseOR(F.lit(NAMELESS))
    return F.coalesce(doc_id.cast("long"), nameless)


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``key``, ``n_shingles`` and the smallest key of the document's
    group as ``name``, for every row of ``docs`` (``doc_id``, ``text``)."""
    docs = docs.select("doc_id", "text", _key(F.col("doc_id"), F.col("text")).alias("key"))
    members = staged(_sets(docs, width, percent), "shingle_sets")
    sets = members.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n"), F.first("listed").alias("listed"))

    # Index lists of two or more sets; each entry also knows the one after it in
    # an order that differs from list to list, so that sets which share many
    # lists meet many partners.
    entries = sets.select(F.posexplode("listed").alias("at", "shingle"), "key", "n")
    ring = Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "key"))
    follows = F.struct("key", "n", "at")
    lists = staged(
        entries.withColumn("next", F.lead(follows).over(ring)).withColumn("first", F.lag("key").over(ring).isNull())
        .where("next is not null or not first").drop("first"), "shingle_lists")
    tried = staged(
        lists.where("next is not null").where(_can_reach(percent, "n", "at", "next.n", "next.at"))
        .select(F.least("key", "next.key").alias("a"), F.greatest("key", "next.key").alias("b")).distinct(), "shingle_pairs")
    texts = docs.select("key", "text")
    links = staged(_linked(tried, texts, width, percent), "shingle_links")

    # What is left: in each list, sets outside its largest group against the rest.
    groups = connected_components(links)
    placed = lists.drop("next").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "group", F.coalesce("component", "key"))
    largest = (placed.groupBy("shingle", "group").count().groupBy("shingle")
               .agg(F.max_by("group", F.struct("count", "group")).alias("largest"), F.count("*").alias("n_groups"),
                    F.ceil(F.sum("count") / LIST_PART).cast("int").alias("parts"))
               .where("n_groups > 1"))
    sketches = members.where("n_shingles > 0").select("set_id", "key", "parity").groupBy("set_id").agg(
        F.min("key").alias("key"), F.first("parity").alias("parity")).drop("set_id")
    open_lists = staged(placed.join(largest, "shingle").join(sketches, "key").select(
        "shingle", "largest", "parts", F.struct("key", "n", "at", "group", "parity").alias("x")), "shingle_open")
    blocks = open_lists.withColumns({"block": _block(F.col("x.n")), "part": F.pmod(F.xxhash64("x.key"), "parts").cast("int")})
    outside = (open_lists.where("x.group <> largest")
               .select("shingle", F.col("x").alias("y"), "parts", F.explode(_blocks_in_reach(percent, "x.n", "x.at")).alias("block"))
               .select("shingle", "y", "block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")))
    rest = staged(
        blocks.join(outside, ["shingle", "block", "part"]).where("x.group <> y.group").where("x.group = largest or x.key < y.key")
        .where(_can_reach(percent, "x.n", "x.at", "y.n", "y.at")).where(_may_reach(percent, "x", "y"))
        .select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")).distinct()
        .join(tried, ["a", "b"], "left_anti"), "shingle_rest")
    # Further links join whole groups.
    late = _linked(rest, texts, width, percent)
    for end in ("a", "b"):
        of_end = groups.select(F.col("node").alias(end), F.col("component").alias("group"))
        late = late.join(of_end, end, "left").withColumn(end, F.coalesce("group", end)).drop("group")
    merged = connected_components(late).select(F.col("node").alias("group"), F.col("component").alias("merged"))

    keys = members.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("node"))
    return (members.select("doc_id", "key", "n_shingles", "set_id").join(keys, "set_id", "left").join(groups, "node", "left")
            .withColumn("group", F.coalesce("component", "node")).join(merged, "group", "left")
            .select("doc_id", "key", "n_shingles", F.coalesce("merged", "group", "key").alias("name")))


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents joined by links of similar word shingles.

    Words are runs of bytes other than white space, with A-Z in lower case; a
    document's set holds its distinct shingles of ``width`` words, or its whole
    word sequence when it has fewer words. Two documents link when their sets'
    Jaccard similarity is at least ``percent`` hundredths.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set)
    and ``component_id``, the smallest id that links lead to, itself included.
    Null and blank texts have an empty set and stand alone. Repeated rows are
    copies, and rows that share an id count as one document when links are
    followed. Rows with a null id join groups but name none (a group of only such
    rows has a null name). Ids must be below 2 ** 62. Other columns of ``docs``
    are not read. Shingles are compared by 64-bit hashes.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return _grouped(rows, width, percent).select(
        "doc_id", "n_shingles", F.when(F.col("name") < NAMELESS, F.col("name")).alias("component_id"))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that ``jaccard_groups`` links to one with a
    smaller id. Of rows that repeat an id, or that have neither id nor other text,
    one stays. All columns are kept."""
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    doc_id, text = (F.col(f"c{names.index(name)}") for name in (id_col, text_col))
    groups = _grouped(rows.select(doc_id.cast("long").alias("doc_id"), text.alias("text")), width, percent)
    chosen = groups.where("key = name").select("key").distinct()
    nth = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return (rows.withColumn("key", _key(doc_id, text)).join(chosen, "key").withColumn("nth", nth).where("nth = 1")
            .select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(names)]))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` whose four-word shingles are at least 85 % alike."""
    return jaccard_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)
