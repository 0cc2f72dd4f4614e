"""Removal of byte strings that documents with smaller ids have, wherever they start.

Positions are ranked by the strings that begin there, of growing length, as in the
doubling construction of a suffix array: each round sorts pairs of a rank so far and
the fingerprint of what lies further out, and positions that no other document shares
drop out. Ranks are Rabin-Karp fingerprints, so a task makes them from its own texts
and only the sorting goes through Spark.

Every window of ``width`` bytes contains a seed, the ``SEED`` bytes with the smallest
fingerprint in it, and equal windows have equal seeds. Only seeds are sorted at first,
about one for every 17 bytes, each with all bytes that its windows cover. Seeds that
one document has alone are done, and so are those whose surroundings an earlier
document has, too. What is left are the edges of repeated strings; there each window
is ranked by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.staging import staged
from tenderlake.llm.text_blocks import TextBlock, mix, text_blocks, window_hashes, window_starts
from tenderlake.sources.tables import read_table

SEED = 20
BLOCK_BYTES = 1_000_000

_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_LAST_ID = 2**63 - 1


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _ranks(ids: pa.Array) -> np.ndarray:
    return np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1]


def _known_earlier(order: np.ndarray, place: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Which entries have an equal entry (in all ``keys``) of an earlier place.
    ``order`` sorts by the keys and then by place."""
    new = np.ones(len(order), dtype=bool)
    new[1:] = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    known = np.empty(len(order), dtype=bool)
    known[order] = place[order] > place[head]
    return known


def _seed_runs(block: TextBlock, width: int, place: np.ndarray):
    """Runs of consecutive windows that share their seed: the text of each, its seed,
    the fingerprint of all its bytes (zero if the block has it earlier) and its first
    byte and the one after its last, as one number. Neighbours in a text that the
    block has earlier are merged."""
    values = _BYTES[block.data]
    at, text = window_starts(block.offsets, width)
    if not len(at):
        return text, values[:0], at, at
    windows, seeds = window_hashes(values, width), _lowest(window_hashes(values, SEED), width - SEED + 1)[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    nth = np.arange(len(at)) - np.repeat(begins, np.diff(np.append(begins, len(at))))
    # In periodic texts a seed recurs; a run ends where its windows stop to overlap.
    first = np.flatnonzero(nth % (width - SEED + 1) == 0)
    last = np.append(first[1:], len(at)) - 1
    text, seeds = text[first], seeds[first]
    rest = mix(windows[at[first]] + _SPREAD * windows[at[last]]) | np.uint64(1)
    start, until = at[first] - block.offsets[text], at[last] - block.offsets[text] + width

    known = _known_earlier(np.lexsort((place[text], rest, seeds)), place[text], seeds, rest)
    new = ~known
    new[0] = True
    new[1:] |= ~known[:-1] | (text[1:] != text[:-1])
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(new)) - 1
    text, known = text[begins], known[begins]
    lone = mix(seeds[begins] + _SPREAD * (begins + 1).astype(np.uint64))
    return text, np.where(known, lone, seeds[begins]), np.where(known, 0, rest[begins].astype(np.int64)), start[begins] << 32 | until[ends]


def _seed_udf(width: int):
    @F.arrow_udf("array<struct<seed: bigint, rest: int, bytes: bigint>>")
    def seeds_of(ids: pa.Array, texts: pa.Array) -> pa.Array:
        place = _ranks(ids)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for block in text_blocks(texts, BLOCK_BYTES):
            text, *runs = _seed_runs(block, width, place[block.first : block.last])
            found.append((text + block.first, *runs))
        row, seeds, rest, covered = (np.concatenate(x) for x in zip(*found))
        values = pa.StructArray.from_arrays(
            [pa.array(seeds.view(np.int64)), pa.array((rest & 0xFFFFFFFF).astype(np.uint32).view(np.int32)), pa.array(covered)], names=["seed", "rest", "bytes"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)), values)

    return seeds_of


def _window_udf(width: int):
    @F.arrow_udf("array<struct<cut: bigint, windows: array<int>>>")
    def windows_of(ids: pa.Array, texts: pa.Array, runs: pa.Array) -> pa.Array:
        """For each run of a text, the fingerprints of its windows. Those that the
        block has earlier are null, and ``cut`` is the stretch that they cover."""
        place, run_ends = _ranks(ids), runs.offsets.to_numpy()
        covered = runs.values.to_numpy(zero_copy_only=False)[run_ends[0] : run_ends[-1]]
        run_ends = run_ends - run_ends[0]
        cuts, prints, known_all, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, bool)], [np.zeros(0, np.int64)]
        for block in text_blocks(texts, BLOCK_BYTES):
            ends = run_ends[block.first : block.last + 1]
            text = np.repeat(np.arange(block.last - block.first), np.diff(ends))
            start, until = covered[ends[0] : ends[-1]] >> 32, covered[ends[0] : ends[-1]] & 0xFFFFFFFF
            n = until - start - width + 1
            run = np.repeat(np.arange(len(n)), n)
            nth = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            if not len(run):
                continue
            windows = window_hashes(_BYTES[block.data], width)[(block.offsets[text] + start)[run] + nth]
            placed = place[block.first : block.last][text][run]
            known = _known_earlier(np.lexsort((placed, windows)), placed, windows)
            # Windows of one run overlap, so what they cover has no gaps.
            low, high = np.full(len(n), width, dtype=np.int64), np.full(len(n), -1, dtype=np.int64)
            np.minimum.at(low, run[known], nth[known])
            np.maximum.at(high, run[known], nth[known])
            cuts.append(np.where(high >= 0, (start + low) << 32 | (start + high + width), 0))
            prints.append((windows & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32))
            known_all.append(known)
            sizes.append(n)
        cuts, sizes = np.concatenate(cuts), np.concatenate(sizes)
        hashes = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                          pa.array(np.concatenate(prints), mask=np.concatenate(known_all)))
        values = pa.StructArray.from_arrays([pa.array(cuts, mask=cuts == 0), hashes], names=["cut", "windows"])
        return pa.ListArray.from_arrays(pa.array(run_ends.astype(np.int32)), values)

    return windows_of


def _cut_udf():
    @F.arrow_udf("struct<kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        """The bytes of each text that no cut covers. Cuts may overlap."""
        ends = cuts.offsets.to_numpy()
        intervals = cuts.values.to_numpy(zero_copy_only=False)
        data, lengths, kept, spans = [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for block in text_blocks(texts):
            mine = ends[block.first : block.last + 1]
            begins = np.repeat(block.offsets[:-1], np.diff(mine))
            own = intervals[mine[0] : mine[-1]]
            depth = np.bincount(begins + (own >> 32), minlength=len(block.data) + 1) - np.bincount(begins + (own & 0xFFFFFFFF), minlength=len(block.data) + 1)
            removed = np.cumsum(depth)[:-1] > 0
            rises = removed.copy()
            rises[1:] &= ~removed[:-1]
            filled = block.offsets[:-1][np.diff(block.offsets) > 0]
            rises[filled] = removed[filled]
            data.append(block.data[~removed])
            lengths.append(np.diff(block.offsets))
            kept.append(np.diff(np.concatenate([[0], np.cumsum(~removed)])[block.offsets]))
            spans.append(np.diff(np.concatenate([[0], np.cumsum(rises)])[block.offsets]))
        lengths, kept = np.concatenate(lengths), np.concatenate(kept)
        offsets = np.concatenate([[0], np.cumsum(kept)]).astype(np.int32)
        left = pa.Array.from_buffers(pa.binary(), len(kept), [None, pa.py_buffer(offsets), pa.py_buffer(np.concatenate(data))])
        return pa.StructArray.from_arrays([left, pa.array(lengths), pa.array(lengths - kept), pa.array(np.concatenate(spans))],
                                          names=["kept", "n_bytes", "n_removed", "n_spans"])

    return cut


def cut_repeated_strings(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without byte strings that documents of smaller ids have.

    Texts are UTF-8 bytes. Every byte is cut that lies in a string of ``width`` bytes
    which also starts, anywhere, in a document with a smaller id. Strings are judged
    on the input, not on what is left, and never run from one document into the next.

    Returns the columns of ``docs``, without the text, and ``kept`` (the bytes left, as
    binary, since a cut may fall inside a character), ``n_bytes`` (before), ``n_removed``
    and ``n_spans`` (maximal runs cut), which replace columns of these names. Null texts
    count as empty. Rows without an id come last, as one document; rows that repeat an
    id are one document, too, and cut nothing from each other.
    """
    if width < 2 * SEED:
        raise ValueError(f"width must be at least {2 * SEED}")
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    doc_id, text = F.col(f"c{names.index(id_col)}"), F.col(f"c{names.index(text_col)}")
    # The joins below use the same exchange of the texts, by id and checksum.
    document = [F.coalesce(doc_id.cast("long"), F.lit(_LAST_ID)), F.coalesce(F.crc32(text.cast("binary")), F.lit(0))]
    of_document = (document[0] == F.col("id")) & (document[1] == F.col("tag"))

    # The checksum has a step of its own, since it would else be made for every seed.
    seeded = rows.select(document[0].alias("id"), document[1].alias("tag"), _seed_udf(width)(document[0], text).alias("runs"))
    found = seeded.select("id", "tag", F.explode("runs").alias("r")).select("id", "tag", "r.*")
    seed, surroundings = Window.partitionBy("seed"), Window.partitionBy("seed", "rest")
    ranked = (found.repartition("seed").withColumn("earliest", F.min("id").over(surroundings))
              .withColumn("shared", (F.min("id").over(seed) < F.max("id").over(seed)) & (F.min("rest").over(seed) < F.max("rest").over(seed))))
    cut = (F.col("rest") == 0) | (F.col("earliest") < F.col("id"))
    marked = staged(ranked.where(cut | F.col("shared")).groupBy("id", "tag").agg(
        F.collect_list(F.when(cut, F.col("bytes"))).alias("cuts"),
        F.collect_list(F.when(~cut, F.struct("bytes", "seed"))).alias("open")), "repeated_strings")

    open_runs = marked.where(F.size("open") > 0).select("id", "tag", "open")
    windows = (rows.join(open_runs.hint("shuffle_hash"), of_document)
               .select("id", "tag", F.explode(F.arrays_zip("open", _window_udf(width)("id", text, F.col("open.bytes")).alias("found"))).alias("r"))
               .select("id", "tag", "r.open.seed", F.shiftright("r.open.bytes", 32).alias("start"), "r.found.*"))
    each = windows.repartition("seed").select("id", "tag", "seed", "start", "cut", F.posexplode("windows").alias("nth", "window"))
    earlier = (F.min("id").over(Window.partitionBy("seed", "window")) < F.col("id")) & F.col("window").isNotNull()
    edges = (each.withColumn("earlier", earlier).where("earlier or (cut is not null and nth = 0)")
             .groupBy("seed", "id", "tag", "start").agg(
                 F.max("cut").alias("cut"), F.min(F.when(F.col("earlier"), F.col("nth"))).alias("low"), F.max(F.when(F.col("earlier"), F.col("nth"))).alias("high"))
             .select("id", "tag", F.array_compact(F.array(
                 "cut", F.shiftleft(F.col("start") + F.col("low"), 32) + F.col("start") + F.col("high") + width)).alias("cuts")))
    cuts = (marked.select("id", "tag", "cuts").unionByName(edges).groupBy("id", "tag").agg(F.flatten(F.collect_list("cuts")).alias("cuts")))

    nothing = F.array().cast("array<bigint>")
    done = rows.join(cuts.hint("shuffle_hash"), of_document, "left").withColumn("done", _cut_udf()(text, F.coalesce("cuts", nothing)))
    new = ("kept", "n_bytes", "n_removed", "n_spans")
    return done.select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names) if n not in (*new, text_col)], *[f"done.{n}" for n in new])


def first_strings_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``documents`` keep when 50-byte strings stay only in the first document
    that has them: byte counts, removed runs and a digest of the bytes left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return cut_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
