"""Encodes and decodes text with merge-type sentencepiece vocabularies.

A text is cut where no piece reaches across, in front of each run of spaces. In
each part the adjacent symbols whose joined piece scores highest are merged first,
the leftmost of equals, until no pair joins to a piece. The parts of a batch that
are new go through their agendas side by side; their ids are checked against the
sentencepiece library and kept for the next batches.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.text_blocks import text_blocks, word_hashes
from tenderlake.sources.tables import read_table

SPACE = "▁"
#: Parts kept per worker, and the longest parts whose agendas run side by side.
MAX_KEPT = 2_000_000
WIDTHS = (6, 9, 13, 20, 40)
_NEVER = np.int32(2**31 - 1)


class SubwordCodec:
    """A vocabulary with byte fallback, from the content of its model file."""

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.first_character = size
        self.byte_ids = np.zeros(256, dtype=np.int32)
        pieces = {}
        for i in range(size):
            if library.is_byte(i):
                self.byte_ids[int(library.id_to_piece(i)[3:5], 16)] = i
            elif library.is_unused(i):
                raise ValueError("vocabularies with unused pieces are not supported")
            elif not library.is_control(i) and not library.is_unknown(i):
                pieces[library.id_to_piece(i)] = i
        if not self.byte_ids.all():
            raise ValueError("the vocabulary has no byte fallback")
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("pieces that reach across a space are not supported")
        self.of_character = np.arange(size, size + 0x110000, dtype=np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        _, rank = np.unique([-library.get_score(i) for i in pieces.values()], return_inverse=True)
        joins = {}
        for (piece, i), order in zip(pieces.items(), rank.tolist()):
            for cut in range(1, len(piece)):
                left, right = (self._symbol(pieces, part) for part in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    joins[(left << 22) | right] = (order, i)
        self.pairs = np.array(sorted(joins), dtype=np.int64)
        self.ranks, self.joined = np.array([joins[k] for k in self.pairs.tolist()], dtype=np.int32).reshape(-1, 2).T.copy()
        self.table: dict[int, tuple[int, int]] | None = None
        self._forget()

    def _symbol(self, pieces: dict, part: str) -> int | None:
        return pieces.get(part, int(self.of_character[ord(part)]) if len(part) == 1 else None)

    def _forget(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.lengths, self.pool = np.zeros(0, np.int64), np.zeros(0, np.int64), [np.zeros(0, np.int32)]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of each pair; a rank of _NEVER where there is none."""
        key = (left.astype(np.int64) << 22) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        held = (self.pairs[at] == key) & (left >= 0) & (right >= 0)
        return np.where(held, self.ranks[at], _NEVER), self.joined[at]

    def _merge_side_by_side(self, symbols: np.ndarray) -> np.ndarray:
        """Merge each row of symbols, filled up with -1, by its own agenda."""
        done = np.full_like(symbols, -1)
        rows = np.arange(len(symbols))
        ranks, joined = self._look_up(symbols[:, :-1], symbols[:, 1:])
        columns = np.arange(symbols.shape[1])
        while len(rows):
            best = ranks.argmin(axis=1)
            live = ranks[np.arange(len(rows)), best] != _NEVER
            if not live.all():
                done[rows[~live]] = symbols[~live]
                rows, symbols, ranks, joined, best = rows[live], symbols[live], ranks[live], joined[live], best[live]
                if not len(rows):
                    break
            every = np.arange(len(rows))
            symbols[every, best] = joined[every, best]
            after = np.minimum(columns + (columns > best[:, None]), len(columns) - 1)
            symbols = np.take_along_axis(symbols, after, axis=1)
            symbols[:, -1] = -1
            shift = np.minimum(after[:, :-1], len(columns) - 2)
            ranks, joined = np.take_along_axis(ranks, shift, axis=1), np.take_along_axis(joined, shift, axis=1)
            ranks[:, -1] = _NEVER
            for at in (np.maximum(best - 1, 0), np.minimum(best, len(columns) - 2)):
                ranks[every, at], joined[every, at] = self._look_up(symbols[every, at], symbols[every, at + 1])
        return done

    def _merge_one(self, symbols: list[int]) -> list[int]:
        """Merge one long part with a heap as its agenda."""
        if self.table is None:
            self.table = dict(zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.joined.tolist())))
        table = self.table
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        agenda: list[tuple[int, int, int, int, int]] = []

        def add(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                found = table.get((symbols[left] << 22) | symbols[right])
                if found:
                    heapq.heappush(agenda, (found[0], left, right, symbols[left], symbols[right]))

        for i in range(len(symbols) - 1):
            add(i, i + 1)
        while agenda:
            _, left, right, a, b = heapq.heappop(agenda)
            if symbols[left] != a or symbols[right] != b or after[left] != right:
                continue
            symbols[left], symbols[right] = table[(a << 22) | b][1], -1
            after[left] = after[right]
            if after[right] < len(symbols):
                before[after[right]] = left
            add(before[left], left)
            add(left, after[left])
        return [s for s in symbols if s >= 0]

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts end to end, and the number of ids of each."""
        characters = self.of_character[np.frombuffer("".join(parts).replace(" ", SPACE).encode("utf-32-le"), np.uint32)]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        begins = np.cumsum(sizes) - sizes
        counts, merged, low = np.zeros(len(parts), dtype=np.int64), [], 0
        for width in WIDTHS:
            some = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            at = np.minimum(begins[some, None] + np.arange(width), len(characters) - 1)
            rows = self._merge_side_by_side(np.where(np.arange(width) < sizes[some, None], characters[at], -1))
            counts[some] = (rows >= 0).sum(axis=1)
            merged.append((some, rows[rows >= 0]))
        for i in np.flatnonzero(sizes > low).tolist():
            ids = np.array(self._merge_one(characters[begins[i] : begins[i] + sizes[i]].tolist()), np.int32)
            counts[i] = len(ids)
            merged.append((np.array([i]), ids))
        symbols, starts = np.empty(counts.sum(), dtype=np.int32), np.cumsum(counts) - counts
        for some, ids in merged:
            n = counts[some]
            symbols[np.repeat(starts[some] - (np.cumsum(n) - n), n) + np.arange(len(ids))] = ids

        other = np.flatnonzero(symbols >= self.first_character)
        if len(other):
            spelled = [self.byte_ids[list(chr(s - self.first_character).encode("utf-8"))] for s in symbols[other].tolist()]
            owner = np.repeat(np.arange(len(parts)), counts)[other]
            width = np.ones(len(symbols), dtype=np.int64)
            width[other] = [len(x) for x in spelled]
            np.add.at(counts, owner, width[other] - 1)
            ends = np.cumsum(width)
            symbols = np.repeat(symbols, width)
            for at, ids in zip((ends - width)[other].tolist(), spelled):
                symbols[at : at + len(ids)] = ids

        # The library puts a space in front of every text but the empty one.
        checked = self.library.encode([part[1:] for part in parts], num_threads=1)
        checked = [ids or [self.library.piece_to_id(SPACE)] for ids in checked]
        sizes = np.fromiter(map(len, checked), np.int64, len(checked))
        expected = np.fromiter((i for ids in checked for i in ids), np.int32, int(sizes.sum()))
        if not np.array_equal(sizes, counts) or not np.array_equal(expected, symbols):
            raise ValueError("merged ids differ from the sentencepiece library's")
        return symbols, counts

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, without begin and end; null texts count as empty."""
        encoded: list[np.ndarray] = []
        texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        for block in text_blocks(texts):
            filled = np.diff(block.offsets) > 0
            data = np.insert(block.data, block.offsets[:-1][filled], 0x20)
            offsets = block.offsets + np.concatenate([[0], np.cumsum(filled)])
            blank = data == 0x20
            head = blank.copy()
            head[1:] &= ~blank[:-1]
            head[offsets[:-1][filled]] = True
            starts = np.flatnonzero(head)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            hashes, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.hashes) > MAX_KEPT:
                self._forget()
            at = np.searchsorted(self.hashes, hashes)
            new = np.ones(len(hashes), dtype=bool)
            inside = at < len(self.hashes)
            new[inside] = self.hashes[at[inside]] != hashes[inside]
            if new.any():
                raw = data.tobytes()
                some = first[new]
                ids, counts = self._encode_parts([raw[a:b].decode("utf-8") for a, b in zip(starts[some].tolist(), ends[some].tolist())])
                known = sum(map(len, self.pool))
                self.pool = [np.concatenate([*self.pool, ids])]
                self.place = np.insert(self.place, at[new], len(self.starts) + np.arange(len(some)))
                self.hashes = np.insert(self.hashes, at[new], hashes[new])
                self.starts = np.append(self.starts, known + np.cumsum(counts) - counts)
                self.lengths = np.append(self.lengths, counts)
            part = self.place[np.searchsorted(self.hashes, hashes)][which]
            lengths = self.lengths[part]
            ends = np.cumsum(lengths)
            ids = self.pool[0][np.repeat(self.starts[part] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
            before = np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]
            encoded += [ids[a:b] for a, b in zip(before[:-1].tolist(), before[1:].tolist())]
        return encoded

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids."""
        return [self.library.decode(x.tolist()) for x in ids]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> SubwordCodec:
    """One codec a worker, so that it keeps what it has encoded."""
    return SubwordCodec(model)


def encode_and_decode(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with begin and end ids, and decode the ids again.

    ``model_path`` is a local file on the driver; tasks get its content. Returns,
    per row of ``docs``: ``doc_id``, ``ids`` (each id as a little-endian unsigned
    32-bit integer, end to end) and ``decoded``. Null texts count as empty and
    give the begin and end ids alone. Rows are independent, so repeated rows and
    null ids need no care; other columns are not read.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def round_trip(texts: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        begin, end = ([i] for i in (codec.library.bos_id(), codec.library.eos_id()))
        ids = [np.concatenate([begin, x, end]) for x in codec.encode(texts)]
        return pa.StructArray.from_arrays(
            [pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(codec.decode(ids), pa.string())],
            names=["ids", "decoded"])

    return docs.select(F.col(id_col).alias("doc_id"), round_trip(F.col(text_col)).alias("r")).select("doc_id", "r.*")


def document_subwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of the subword ids of ``documents``, and a digest of the
    text that they decode to, with the vocabulary in the folder TOKENIZER_DIR."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(read_table(spark, data_dir, "documents"), model_path).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
