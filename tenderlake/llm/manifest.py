"""A Merkle tree over a dataset's documents, and checks of single documents against it.

Each document is a leaf. The leaves of a source are hashed together in runs of 16, the
results again, and so on up to one digest; the sources' digests make up the tree's top
in the same way. A digest at the root so vouches for every document, and a document is
checked with its siblings on the way up alone.

Every node carries the interval of leaf ranks that it covers. Intervals of a tree are
nested, so a node's parent is the one on the next level that contains its interval, and
its siblings are what is left of the parent's interval without its own. Levels are
joined one at a time, on the stretch of ranks that a parent can cover; at most 16 rows
meet there, whatever the size of a source.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlake.llm.ranks import ranked
from tenderlake.llm.staging import staged

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SIBLINGS = "array<struct<left: string, right: string>>"


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """SHA-256 of a row's fields, each with its length in bytes; null is a dash."""
    def shown(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(shown, fields)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["digest"]), "")


def _levels(leaves: DataFrame, job: str) -> list[DataFrame]:
    """The inner nodes over ``leaves`` (``tree``, ``n``, ``low``, ``high``, ``digest``),
    a table for each level from below: the same columns, and ``members``, the nodes
    directly under a node."""
    levels, nodes, span = [], leaves, 1
    largest = leaves.agg(F.max("n")).first()[0] or 0
    while span < largest:
        stretch = F.expr(f"low div {span * FAN_OUT}")
        runs = nodes.where(F.col("n") > span).groupBy("tree", "n", stretch.alias("stretch")).agg(
            F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("members"))
        nodes = staged(runs.select("tree", "n", F.col("members")[0]["low"].alias("low"), F.element_at("members", -1)["high"].alias("high"),
                                   F.sha2(_joined(F.col("members")), 256).alias("digest"), "members"), job)
        levels.append(nodes)
        span *= FAN_OUT
    return levels


def _with_siblings(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """``leaves`` with ``siblings``, the digests left and right of the way on each level
    from the leaf to its tree's top, and ``top``, the digest there."""
    beside = F.struct(_joined(F.filter("family", lambda node: node["high"] <= F.col("low"))).alias("left"),
                      _joined(F.filter("family", lambda node: node["low"] >= F.col("high"))).alias("right"))
    nothing = F.array().cast(_SIBLINGS)
    above = None
    for depth in range(len(levels), -1, -1):
        nodes = levels[depth - 1] if depth else leaves
        columns = [F.col(name) for name in nodes.columns]
        if above is None:
            found = nodes.select(*columns, nothing.alias("siblings"), F.col("digest").alias("top"))
        else:
            stretch = F.expr(f"low div {FAN_OUT ** (depth + 1)}")
            parents = above.select(F.col("tree").alias("of_tree"), stretch.alias("stretch"), F.col("low").alias("from"), F.col("high").alias("until"),
                                   F.col("members").alias("family"), F.col("siblings").alias("further"), F.col("top").alias("summit"))
            contained = (F.col("from") <= F.col("low")) & (F.col("high") <= F.col("until"))
            found = nodes.join(parents, F.col("tree").eqNullSafe(F.col("of_tree")) & (stretch == F.col("stretch")) & contained, "left").select(
                *columns, F.when(F.col("from").isNull(), nothing).otherwise(F.concat(F.array(beside), "further")).alias("siblings"),
                F.coalesce("summit", "digest").alias("top"))
        above = found
    return above


@dataclass(frozen=True)
class Manifest:
    """``leaves`` and the ``levels`` of nodes over them, for all sources, and for each
    source its digest (``subroot``), the siblings from there to the root, and ``root``."""

    fields: tuple[str, ...]
    leaves: DataFrame
    levels: list[DataFrame]
    sources: DataFrame

    def check(self, docs: DataFrame) -> DataFrame:
        """Check each document of the manifest against ``docs``, the dataset as it is now.

        Returns, per document of the manifest: ``doc_id``, ``leaf``, ``subroot``,
        ``root`` and ``siblings`` (digests left and right of the way to the root, from
        below), all as recorded; ``folded_root``, the root that follows from the
        document as it is now and the recorded siblings; and ``verified``, whether the
        two roots are equal. A document that is gone has no folded root and is not
        verified. Of rows that repeat an id, each is looked for by its whole content
        first; rows without an id are found by their content only. Documents that were
        added give no row.
        """
        now = staged(docs.select("doc_id", leaf_digest(self.fields).alias("found")), "manifest_check")
        unchanged = now.select("found").distinct()
        changed = now.groupBy("doc_id").agg(F.min("found").alias("other"))
        leaves = self.leaves.join(unchanged, F.col("digest") == F.col("found"), "left").join(changed, "doc_id", "left")
        ways = _with_siblings(leaves.withColumn("now", F.coalesce("found", "other")).drop("found", "other"), self.levels)
        ways = ways.join(self.sources, F.col("tree").eqNullSafe(F.col("source")))
        ways = ways.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "now", F.concat("siblings", "to_root").alias("siblings"))
        folded = F.aggregate("siblings", F.col("now"), lambda digest, level: F.sha2(F.concat(level["left"], digest, level["right"]), 256))
        return ways.withColumn("folded_root", folded).withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))).drop("now")


def build_manifest(docs: DataFrame, fields: tuple[str, ...] = FIELDS) -> Manifest:
    """The Merkle tree over ``docs``, which have ``doc_id``, ``source`` and ``fields``.

    Documents of a source are ordered by ``doc_id``, nulls first; rows that repeat an id
    are documents of their own, ordered by content. A null source is a source. Columns
    that ``fields`` leaves out are not vouched for.
    """
    digests = staged(docs.select("doc_id", F.col("source").alias("tree"), leaf_digest(fields).alias("digest")), "manifest_digests")
    leaves = _leaves(ranked(digests, "tree", ["doc_id", "digest"], "manifest_leaves"))
    levels = _levels(leaves, "manifest_nodes")
    tops = [nodes.where("low = 0 and high = n").select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "digest") for nodes in (leaves, *levels)]
    subroots = _leaves(ranked(reduce(DataFrame.unionByName, tops), "tree", ["source"], "manifest_sources"))
    sources = _with_siblings(subroots, _levels(subroots, "manifest_top")).select(
        "source", F.col("digest").alias("subroot"), F.col("siblings").alias("to_root"), F.col("top").alias("root"))
    return Manifest(fields, leaves, levels, staged(sources, "manifest_roots"))


def _leaves(rows: DataFrame) -> DataFrame:
    return rows.withColumn("low", F.col("rank")).withColumn("high", F.col("rank") + 1).drop("rank")


def siblings_digest(siblings: Column) -> Column:
    """One digest of all siblings on a document's way, from below and from the left."""
    return F.sha2(F.array_join(F.transform(siblings, lambda level: F.concat(level["left"], level["right"])), ""), 256)
