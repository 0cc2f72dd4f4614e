"""Packs documents into training sequences of several permitted lengths.

Documents go, longest first, into the open sequence that they leave the least room
in. When none has room, a new one is opened. Its length is the one that costs least
per word once the longest documents still to come have filled it, so that all
permitted lengths are weighed against the documents at hand. At last each sequence
shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.text_blocks import text_blocks
from tenderlake.sources.tables import read_table

LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Cost of a sequence in word equivalents: a fixed part, its length, and attention.
FIXED_COST, ATTENTION_SPAN = 64, 16384
#: A sequence this full is closed at the end of a batch; others are packed anew, as
#: long as no more than so many documents wait. The fullest are closed first.
FULL_ENOUGH = 0.98
MOST_WAITING = 4096


def cost(length: int) -> float:
    return FIXED_COST + length + length * length / ATTENTION_SPAN


class Packer:
    """Best-fit packing of item sizes into bins of the permitted lengths."""

    def __init__(self, lengths: tuple[int, ...] = LENGTHS):
        self.lengths = sorted(lengths)

    def pack(self, sizes: list[int]) -> list[list[int]]:
        """Bins as lists of item numbers. No size may exceed the largest length."""
        bins: list[list[int]] = []
        with_room: dict[int, list[int]] = {}
        rooms = 0  # bit r is set if some bin has room r
        left = Counter(sizes)
        to_come = sum(1 << size for size in left)  # bit s is set if an item of size s is left
        for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
            size = sizes[item]
            left[size] -= 1
            if not left[size]:
                to_come ^= 1 << size
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                at = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                room, at = self.cheapest(size, left, to_come), len(bins)
                bins.append([])
            bins[at].append(item)
            room -= size
            if room:
                with_room.setdefault(room, []).append(at)
                rooms |= 1 << room
        return bins

    def cheapest(self, size: int, left: Counter, to_come: int) -> int:
        """The length to open for an item of ``size``, given the items left."""
        rates = []
        for length in self.lengths:
            room, sizes = length - size, to_come
            if room < 0:
                continue
            while fitting := sizes & ((2 << room) - 1):
                largest = fitting.bit_length() - 1
                room -= largest * min(left[largest], room // largest)
                sizes = fitting ^ (1 << largest)
            rates.append((cost(self.shrunk(length - room)) / (length - room), length))
        return min(rates)[1]

    def shrunk(self, size: int) -> int:
        return next(n for n in self.lengths if n >= size)


def pack_sequences(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, id_col: str = "doc_id", text_col: str = "text",
                   size_col: str | None = None) -> DataFrame:
    """Lay out whole documents in sequences of the permitted ``lengths``, in words, or in
    the unit of ``size_col``, a column with each document's length (for instance in the
    tokens of a model; ``first_word`` and ``n_words`` then count these).

    Each document ends with a mark that takes one place. Documents longer than the
    longest sequence go on in further ones. Tasks pack the documents they read,
    batch by batch, and hand a limited number of those in sequences with much room to
    the next batch, so memory follows the batch and nothing is shuffled.

    Returns a row per document and sequence: ``doc_id``, ``first_word`` and
    ``n_words`` (the part of the document), ``sequence_id``, ``sequence_length``
    and ``position`` (its first place there). Texts without words, null ones
    included, get one row without a sequence. Null and repeated ids are packed
    like any others; other columns are not read.
    """
    packer = Packer(lengths)
    most = packer.lengths[-1] - 1
    names = ["doc_id", "first_word", "n_words", "sequence_id", "sequence_length", "position"]

    def pack(batches):
        next_id = TaskContext.get().partitionId() << 33
        waiting = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, bool)]

        def laid_out(ids, firsts, words, nameless, last):
            """Rows of the closed sequences, and the parts that wait."""
            nonlocal next_id
            sizes = words + 1
            rows, places, open_ = [], [], []
            packed = [(items, int(sizes[items].sum())) for items in packer.pack(sizes.tolist())]
            for items, filled in sorted(packed, key=lambda p: p[1] / packer.shrunk(p[1])):
                length = packer.shrunk(filled)
                if not last and filled < FULL_ENOUGH * length and len(open_) + len(items) <= MOST_WAITING:
                    open_ += items
                    continue
                rows += items
                position = 0
                for size in sizes[items].tolist():
                    places.append((next_id, length, position))
                    position += size
                next_id += 1
            at = np.array(places, dtype=np.int64).reshape(-1, 3)
            rows, open_ = np.array(rows, dtype=np.int64), np.array(open_, dtype=np.int64)
            batch = pa.RecordBatch.from_arrays(
                [pa.array(ids[rows], mask=nameless[rows]), pa.array(firsts[rows]), pa.array(words[rows]), *(pa.array(c) for c in at.T)], names=names)
            return batch, [x[open_] for x in (ids, firsts, words, nameless)]

        for batch in batches:
            ids = batch.column(0)
            nameless, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
            words = (batch.column(1).fill_null(0).to_numpy() if size_col else
                     np.concatenate([np.zeros(0, np.int64), *(np.diff(block.words()[2]) for block in text_blocks(batch.column(1)))]))
            blank = words == 0
            nothing = pa.nulls(int(blank.sum()), pa.int64())
            zeros = pa.array(np.zeros(len(nothing), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(ids[blank], mask=nameless[blank]), zeros, zeros, nothing, nothing, nothing], names=names)
            parts = -(-words // most)
            row = np.repeat(np.arange(len(words)), parts)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
            new = (ids[row], nth * most, np.minimum(words[row] - nth * most, most), nameless[row])
            done, waiting = laid_out(*(np.concatenate(pair) for pair in zip(waiting, new)), last=False)
            yield done
        yield laid_out(*waiting, last=True)[0]

    schema = ", ".join(f"{name} bigint" for name in names)
    return docs.select(F.col(id_col).cast("long"), F.col(size_col).cast("long") if size_col else F.col(text_col)).mapInArrow(pack, schema)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences made of ``documents``."""
    return pack_sequences(read_table(spark, data_dir, "documents"))
