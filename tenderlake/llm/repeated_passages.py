"""Removal of passages that the corpus has already had, word for word.

Every window of ``width`` consecutive words gets a Rabin-Karp hash; windows whose
hash also starts earlier in the corpus are cut, and overlapping ones merge into
maximal intervals. To keep most windows out of the shuffle, each is first known
by its anchor, the smallest hash among the shorter word runs inside it: equal
windows have equal anchors, and only about one word in seven starts one. Anchors
are counted over the whole corpus, and then all windows under a repeated anchor.

Tasks settle what repeats within a block of texts themselves and send one row for
it, so a passage that a third of the documents share arrives as a row per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlake.llm.text_blocks import TextBlock, mix, text_blocks, window_hashes, window_starts, word_hashes
from tenderlake.sources.tables import read_table

#: Words in the runs whose hashes serve as anchors, at most.
ANCHOR_WORDS = 6
BLOCK_BYTES = 8_000_000
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_LAST_ID = 2**63 - 1


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _windows(block: TextBlock, width: int):
    """Starts, texts and anchors of a block's windows; the first word of each
    text; the word hashes; and the hashes of the runs that can be anchors."""
    starts, ends, before = block.words()
    words = word_hashes(block.data, starts, ends)
    at, text = window_starts(before, width)
    run = min(ANCHOR_WORDS, width)
    runs = window_hashes(words, run)
    anchors = _sliding(runs, width - run + 1, np.minimum)[at] if len(at) else words[:0]
    return at, text, anchors, before, words, runs


def _block_anchors(block: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's anchors: text, anchor, whether the block repeats it, and the
    key to count it under: itself once a block, else one that nothing shares."""
    at, _, anchors, before, words, runs = _windows(block, width)
    reach = width - min(ANCHOR_WORDS, width) + 1
    if not len(at):
        return at, anchors, at.astype(bool), anchors
    lowest = np.zeros(len(runs) + reach - 1, dtype=np.uint64)
    lowest[at + reach - 1] = anchors
    lowest = np.concatenate([lowest, np.zeros(reach - 1, np.uint64)])
    places = np.flatnonzero(_sliding(lowest, reach, np.maximum)[: len(runs)] == runs)
    found, text = runs[places], np.searchsorted(before, places, side="right") - 1
    order = np.lexsort((text, found))
    found, text = found[order], text[order]
    new = np.concatenate([[True], found[1:] != found[:-1]])
    times = np.diff(np.concatenate([np.flatnonzero(new), [len(found)]]))
    repeated = np.repeat(times > 1, times)
    keep = new | np.concatenate([[True], text[1:] != text[:-1]])
    key = np.where(new, found, mix(found + _SPREAD * (text + 1).astype(np.uint64)))
    order = np.argsort(text[keep], kind="stable")
    return text[keep][order], found[keep][order], repeated[keep][order], key[keep][order]


def _lists(texts: list[np.ndarray], n_rows: int, values: pa.Array) -> pa.Array:
    """A list for each row from values sorted by row."""
    row = np.concatenate(texts) if texts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n_rows + 1)).astype(np.int32)), values)


def _joined(parts: list[np.ndarray], dtype) -> np.ndarray:
    return np.concatenate(parts).astype(dtype, copy=False) if parts else np.zeros(0, dtype)


def _anchor_udf(width: int):
    @F.arrow_udf("array<struct<key: bigint, anchor: bigint, repeated: boolean>>")
    def anchors_of(texts: pa.Array) -> pa.Array:
        rows, anchors, repeated, keys = [], [], [], []
        for block in text_blocks(texts, BLOCK_BYTES):
            text, anchor, known, key = _block_anchors(block, width)
            rows.append(text + block.first)
            anchors.append(anchor)
            repeated.append(known)
            keys.append(key)
        values = pa.StructArray.from_arrays(
            [pa.array(key := _joined(keys, np.uint64).view(np.int64)),
             pa.array(anchor := _joined(anchors, np.uint64).view(np.int64), mask=anchor == key),
             pa.array(_joined(repeated, bool))], names=["key", "anchor", "repeated"])
        return _lists(rows, len(texts), values)

    return anchors_of


def _breaks(*columns: np.ndarray) -> np.ndarray:
    """Where a new run begins: some column changes, the last by other than one."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = columns[-1][1:] != columns[-1][:-1] + 1
    for column in columns[:-1]:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _window_udf(width: int):
    @F.arrow_udf("array<struct<key: bigint, start: int, until: int, hashes: array<bigint>>>")
    def windows_of(ids: pa.Array, tags: pa.Array, texts: pa.Array, wanted: pa.Array) -> pa.Array:
        """Runs of windows under repeated anchors. Those that the block already
        has earlier are given as intervals to cut, the others with their hashes."""
        order = np.lexsort((tags.to_numpy(zero_copy_only=False), ids.to_numpy(zero_copy_only=False)))
        pairs = np.stack([ids.to_numpy(zero_copy_only=False), tags.to_numpy(zero_copy_only=False)])[:, order]
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)])) if len(order) else 0
        wanted_ends = wanted.offsets.to_numpy()
        wanted_values = wanted.values.to_numpy(zero_copy_only=False).view(np.uint64)
        rows, keys, starts, untils, sizes, hashes = [], [], [], [], [], []
        for block in text_blocks(texts, BLOCK_BYTES):
            at, text, anchors, before, words, _ = _windows(block, width)
            salt = _SPREAD * np.arange(1, block.last - block.first + 1, dtype=np.uint64)
            ends = wanted_ends[block.first : block.last + 1]
            known = wanted_values[ends[0] : ends[-1]] + np.repeat(salt, np.diff(ends))
            held = np.isin(anchors + salt[text], known, kind="sort")
            at, text, anchors = at[held], text[held], anchors[held]
            if not len(at):
                continue
            window, start, place = window_hashes(words, width)[at], at - before[text], rank[text + block.first]
            by = np.lexsort((start, place, window))
            new = np.concatenate([[True], window[by][1:] != window[by][:-1]])
            head = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
            later = np.empty(len(by), dtype=bool)
            later[by] = (place[by] != place[head]) | (start[by] != start[head])

            cut = np.flatnonzero(later)
            first = _breaks(text[cut], start[cut])
            last = np.concatenate([first[1:], [len(cut)]])[: len(first)] - 1
            a = cut[first]
            left = np.flatnonzero(~later)
            begin = _breaks(text[left], anchors[left].view(np.int64), start[left])
            b = left[begin]
            row = np.concatenate([text[a], text[b]])
            by_row = np.argsort(row, kind="stable")
            rows.append(row[by_row] + block.first)
            keys.append(np.concatenate([mix(anchors[a] + _SPREAD * (at[a] + 1).astype(np.uint64)), anchors[b]])[by_row])
            starts.append(np.concatenate([start[a], start[b]])[by_row])
            untils.append(np.concatenate([start[cut[last]] + width, np.zeros(len(b), np.int64)])[by_row])
            length = np.concatenate([np.zeros(len(a), np.int64), np.diff(np.concatenate([begin, [len(left)]]))])[by_row]
            sizes.append(length)
            hashes.append(window[left])
        until = _joined(untils, np.int32)
        hash_ends = np.concatenate([[0], np.cumsum(_joined(sizes, np.int64))]).astype(np.int32)
        values = pa.StructArray.from_arrays(
            [pa.array(_joined(keys, np.uint64).view(np.int64)), pa.array(_joined(starts, np.int32)),
             pa.array(until, mask=until == 0),
             pa.ListArray.from_arrays(pa.array(hash_ends), pa.array(_joined(hashes, np.uint64).view(np.int64)))],
            names=["key", "start", "until", "hashes"])
        return _lists(rows, len(texts), values)

    return windows_of


def _cut_udf():
    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        """Texts without the words in ``cuts``: lists of intervals that may overlap,
        each with its first word in the upper 32 bits and the one after its last in
        the lower."""
        kept, n_words, n_removed = [], [], []
        for block in text_blocks(texts):
            starts, _, before = block.words()
            data = block.data.tobytes()
            for i in range(block.last - block.first):
                low, high = int(before[i]), int(before[i + 1])
                begin, end = int(block.offsets[i]), int(block.offsets[i + 1])
                n_words.append(high - low)
                intervals = cuts[block.first + i].as_py()
                if not intervals:
                    kept.append(data[begin:end])
                    n_removed.append(0)
                    continue
                pieces, done, removed = [], 0, 0
                position = begin
                for interval in sorted(intervals):
                    start, until = max(interval >> 32, done), interval & 0xFFFFFFFF
                    if until > start:
                        pieces.append(data[position : int(starts[low + start])])
                        position = int(starts[low + until]) if low + until < high else end
                        removed += until - start
                        done = until
                kept.append(b"".join(pieces) + data[position:end])
                n_removed.append(removed)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            names=["text", "n_words", "n_removed"])

    return cut


def cut_repeated_passages(docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the word sequences that occur earlier in the corpus.

    A window is ``width`` consecutive words (runs of bytes other than white
    space) of one document. Every word that lies in a window whose words also
    start earlier (in a document with a smaller id, or further up in the same
    document) is cut, with the white space after it. Windows are judged on the
    input, not on what is left.

    Returns the columns of ``docs`` with the text cut, and ``n_words`` (before)
    and ``n_removed``, which replace columns of these names. Null texts come back
    empty. Rows without an id count as the last documents. Rows that repeat an id
    and text are one document and are cut alike; different texts under one id
    are ordered by their checksum.
    """
    names = docs.columns
    rows = docs.toDF(*[f"c{i}" for i in range(len(names))])
    doc_id, text = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    doc_id, text = F.col(doc_id), F.col(text)

    # Both joins use the same exchange of the texts, by id and checksum.
    document = [F.coalesce(doc_id.cast("long"), F.lit(_LAST_ID)), F.coalesce(F.crc32(text.cast("binary")), F.lit(0))]
    of_document = (document[0] == F.col("id")) & (document[1] == F.col("tag"))

    found = rows.select(document[0].alias("id"), document[1].alias("tag"), F.explode(_anchor_udf(width)(text)).alias("a")).select(
        "id", "tag", "a.*")
    repeated = (found.withColumn("times", F.count("*").over(Window.partitionBy("key")))
                .where("repeated or times > 1")
                .groupBy("id", "tag").agg(F.collect_list(F.coalesce("anchor", "key")).alias("anchors")))

    windows = (rows.join(repeated.hint("shuffle_hash"), of_document)
               .select("id", "tag", F.explode(_window_udf(width)("id", "tag", text, "anchors")).alias("w"))
               .select("id", "tag", "w.*"))
    spread = windows.repartition("key").select("id", "tag", "key", "start", "until", F.posexplode_outer("hashes").alias("nth", "hash"))
    place = F.struct("id", "tag", (F.col("start") + F.coalesce("nth", F.lit(0))).alias("start"))
    interval = F.shiftleft(F.col("place.start").cast("long"), 32) + F.coalesce("until", F.col("place.start") + width)
    cuts = (spread.select("key", "hash", "until", place.alias("place"))
            .withColumn("earliest", F.min("place").over(Window.partitionBy("key", "hash")))
            .where("until is not null or place > earliest")
            .select("place.id", "place.tag", interval.alias("interval"))
            .groupBy("id", "tag").agg(F.collect_list("interval").alias("cuts")))

    done = rows.join(cuts.hint("shuffle_hash"), of_document, "left").withColumn("done", _cut_udf()(text, F.col("cuts")))
    kept = [F.col("done.text").alias(n) if n == text_col else F.col(f"c{i}").alias(n)
            for i, n in enumerate(names) if n not in ("n_words", "n_removed")]
    return done.select(*kept, "done.n_words", "done.n_removed")


def first_occurrences_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """What ``documents`` keep when 20-word passages stay only where they occur
    first: word counts and a digest of the kept words, joined by single spaces."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))
