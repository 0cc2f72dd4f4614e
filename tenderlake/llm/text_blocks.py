"""Words and rolling hashes of whole texts, computed over Arrow batches.

Tasks see their rows as Arrow batches. ``text_blocks`` cuts a batch into blocks
of a few megabytes of UTF-8, so that memory follows the block and not the batch,
and the functions below work on all texts of a block at once. A word is a
maximal run of bytes other than space and 0x09-0x0D; UTF-8 never uses these
bytes inside a longer character. A text is never split, so a single huge text
makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[int, np.ndarray] = {}


@dataclass
class TextBlock:
    """Rows ``first`` to ``last`` (exclusive) of a batch: their UTF-8 bytes end to
    end, where each text begins (one more entry than rows), and their words."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte positions where words start and end, and for each text (and once
        more at the end) the number of words before it."""
        solid = ~_SPACE[self.data]
        begins = np.unique(self.offsets[:-1][np.diff(self.offsets) > 0])
        before = np.empty_like(solid)
        before[1:] = solid[:-1]
        before[begins] = False
        starts = np.flatnonzero(solid & ~before)
        after = np.empty_like(solid)
        after[:-1] = solid[1:]
        after[begins[1:] - 1] = False
        after[-1:] = False
        ends = np.flatnonzero(solid & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The texts of one batch in blocks; a null text counts as an empty one."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextBlock(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64; kept, and made anew only to grow."""
    table = _powers.get(int(base))
    if table is None or len(table) < size:
        table = np.full(max(size, 1_100_000), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        _powers[int(base)] = table
    return table[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of values[start:end] for each pair, from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table(_BASE, len(values)), out=sums[1:])
    return (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(values) + 1)[starts]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes; a megabyte or one word at a time."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    low = 0
    while low < len(starts):
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + 1_000_000)))
        first = starts[low]
        values = _BYTE_VALUES[data[first : ends[high - 1]]]
        hashes[low:high] = _range_hashes(values, starts[low:high] - first, ends[low:high] - first)
        low = high
    return mix(hashes + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every ``size`` consecutive values, by start; those at the
    end of one text reach into the next and are for the caller to leave out."""
    starts = np.arange(max(0, len(words) - size + 1))
    return mix(_range_hashes(words, starts, starts + size))


def window_starts(counts_before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the windows that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(counts_before) - size + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    return np.arange(counts.sum()) + np.repeat(counts_before[:-1] - (np.cumsum(counts) - counts), counts), texts
