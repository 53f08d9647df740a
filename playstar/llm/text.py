"""Vectorised word and window hashing over whole Arrow batches of texts.

A block is the concatenated UTF-8 bytes of some documents with their offsets.
All functions work on a block at once, so short documents cost no Python loop.
Hashes are 64-bit polynomial sums of random values, so the hash of any run of
values follows from two prefix sums; equal runs always have equal hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# The arrays made of a block take about a hundred times its size, in every Python worker.
BLOCK_BYTES = 1 << 18


def spaces() -> np.ndarray:
    """True for the bytes that separate words: blank and the controls tab to carriage return."""
    table = np.zeros(256, bool)
    table[[0x20, *range(0x09, 0x0E)]] = True
    return table


def non_alphanumeric() -> np.ndarray:
    """True for every ASCII byte but digits and a-z; other scripts' bytes belong to words."""
    table = np.zeros(256, bool)
    table[:128] = True
    table[ord("0"):ord("9") + 1] = False
    table[ord("a"):ord("z") + 1] = False
    return table


def text_blocks(batches, *columns: str, block_bytes: int = BLOCK_BYTES):
    """(column values..., bytes, offsets) for runs of rows whose texts fill about ``block_bytes``.

    Each batch has a string column ``text`` (null counts as empty) and the
    named columns. A longer text is a block of its own, never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text").cast(pa.large_binary())
        texts = texts.fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
            yield (*(batch.column(c).slice(first, last - first) for c in columns),
                   data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            first = last


def rows_with(batches, column: str):
    """The batches without rows whose ``column`` is null.

    Filtering here, after a left join, rather than in the plan keeps the texts'
    exchange the same for all joins of one plan, so that Spark reuses it.
    """
    for batch in batches:
        yield batch.filter(batch.column(column).is_valid())


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_bounds(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray):
    """(starts, ends, word_offsets): byte bounds of every word, and each document's range of words."""
    inside = np.empty(len(data) + 1, bool)
    inside[:-1] = ~separators[data]
    inside[-1] = False
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def scrambled(values: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that every bit of the result depends on all input bits."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RunHasher:
    """Hashes of runs of values; keeps its tables of powers between blocks."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)
        self.byte_values = scrambled(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums to pass to ``runs``; bytes are replaced by random 64-bit values first."""
        if values.dtype == np.uint8:
            values = self.byte_values[values]
        if len(self.up) <= len(values):
            size = max(2 * len(self.up), len(values) + 1)
            self.up, self.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[:len(values)], out=out[1:])
        return out

    def runs(self, sums: np.ndarray, starts, ends) -> np.ndarray:
        """The hash of values[start:end] for every pair of bounds."""
        return scrambled((sums[ends] - sums[starts]) * self.down[starts])

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self.runs(self.sums(data), starts, ends)

    def windows(self, values: np.ndarray, length: int) -> np.ndarray:
        """The hash of every run of ``length`` values, by its start."""
        if len(values) < length:
            return np.zeros(0, np.uint64)
        sums = self.sums(values)
        count = len(values) - length + 1
        return scrambled((sums[length:] - sums[:count]) * self.down[:count])


def owners(offsets: np.ndarray) -> np.ndarray:
    """The document number of each item, from the documents' item offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """True for each of ``size`` positions that lies in one of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def sliding(least, values: np.ndarray, width: int) -> np.ndarray:
    """``least`` (np.minimum or np.maximum) over every run of ``width`` values, by its start."""
    out, reach = values, 1
    while 2 * reach <= width:
        out, reach = least(out[:-reach], out[reach:]), 2 * reach
    rest = width - reach
    return least(out[:-rest], out[rest:]) if rest else out


def marks(hasher: RunHasher, values: np.ndarray, bounds: np.ndarray, length: int, window: int):
    """(first, last, mark) of stretches of windows that share a mark, over all windows within one document.

    A window's mark is the least hash of the runs of ``length`` values in it.
    Equal windows have equal marks, and neighbours mostly share theirs, so marks
    find the windows that may be repeated at a fraction of the cost.
    """
    none = np.zeros(0, np.int64)
    if len(values) < window:
        return none, none, np.zeros(0, np.uint64)
    least = sliding(np.minimum, hasher.windows(values, length), window - length + 1)
    across = covered(np.maximum(bounds[1:] - window + 1, bounds[:-1]), bounds[1:], bounds[-1])[:len(least)]
    change = np.ones(len(least), bool)
    change[1:] = (least[1:] != least[:-1]) | (across[1:] != across[:-1])
    change[bounds[bounds < len(least)]] = True
    first = np.flatnonzero(change)
    last = np.append(first[1:], len(least)) - 1
    inside = ~across[first]
    return first[inside], last[inside], least[first[inside]]


def chosen_runs(hasher: RunHasher, values: np.ndarray, bounds: np.ndarray, length: int, window: int):
    """(positions, hashes) of the runs of ``length`` values that mark some window within one document."""
    if len(values) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    width = window - length + 1
    hashes = hasher.windows(values, length)
    least = sliding(np.minimum, hashes, width)
    least[covered(np.maximum(bounds[1:] - window + 1, bounds[:-1]), bounds[1:], bounds[-1])[:len(least)]] = 0
    edge = np.zeros(width - 1, np.uint64)
    at = np.flatnonzero((hashes == sliding(np.maximum, np.concatenate([edge, least, edge]), width)) & (hashes > 0))
    return at, hashes[at]


def as_long(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))
