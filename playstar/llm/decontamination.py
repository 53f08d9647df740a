"""Find and remove benchmark passages in training documents with an FM-index per shard.

Every task indexes its own documents, a shard of half a megabyte at a time: it
numbers the words that occur in the benchmark, sorts the suffixes of the
remaining word runs, and keeps the Burrows-Wheeler transform in a wavelet
matrix. All benchmark phrases are then searched backwards at once, and their
occurrences located through sampled suffix positions. Documents are never
shuffled; the benchmark reaches the tasks in parts of a bounded size, one pass
within the same task for each part.
"""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.llm.columns import put_back, set_aside
from playstar.llm.text import RunHasher, covered, lower_ascii, non_alphanumeric, owners, text_blocks, word_bounds

PART_BYTES = 4 << 20
SHARD_BYTES = 1 << 19
SAMPLE_STEP = 8
_END, _GAP, _FIRST_WORD = 0, 1, 2
SPANS = "array<struct<first_word:int,end_word:int,start:int,end:int>>"


def phrase_table(items: list[tuple[str | None, str | None]], length: int) -> SimpleNamespace:
    """The distinct windows of some benchmark items as rows of word numbers, right-aligned, padded with -1."""
    batch = pa.record_batch({"text": pa.array([text for _, text in items], pa.string())})
    hasher, tables, of_item = RunHasher(), [np.zeros((0, length), np.uint64)], [np.zeros(0, np.int64)]
    present, first = [np.zeros((0, length), bool)], 0
    for data, offsets in text_blocks([batch]):
        data = lower_ascii(data)
        starts, ends, bounds = word_bounds(data, offsets, non_alphanumeric())
        words = hasher.words(data, starts, ends)
        counts = np.diff(bounds)
        windows = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
        item = np.repeat(np.arange(len(counts)), windows)
        start = bounds[item] + np.arange(len(item)) - np.repeat(np.cumsum(windows) - windows, windows)
        place = (start - length + np.minimum(counts[item], length))[:, None] + np.arange(length)
        present.append(place >= start[:, None])
        tables.append(words[np.maximum(place, 0)] if len(words) else np.zeros((0, length), np.uint64))
        of_item.append(item + first)
        first += len(offsets) - 1
    known, hashes = np.concatenate(present), np.concatenate(tables)
    vocabulary = np.unique(hashes[known])
    table = np.full(hashes.shape, -1, np.int32)
    table[known] = np.searchsorted(vocabulary, hashes[known]) + _FIRST_WORD
    table, phrase = np.unique(table, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([phrase.ravel(), np.concatenate(of_item)], axis=1), axis=0)
    return SimpleNamespace(
        vocabulary=vocabulary, words=table, lengths=(table >= 0).sum(axis=1), items=pairs[:, 1],
        first_item=np.searchsorted(pairs[:, 0], np.arange(len(table) + 1)), names=[name for name, _ in items])


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The positions of ``symbols`` (whose last one is the unique smallest) in the order of their suffixes.

    Prefix doubling: suffixes that are still tied are sorted again by the rank
    of what follows the compared part, which doubles every time.
    """
    size, bits = len(symbols), int(symbols.max()).bit_length()
    depth = max(1, 62 // bits)
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    key = np.zeros(size, np.int64)
    for i in range(depth):
        key = key << bits | padded[i:i + size]
    order = np.argsort(key, kind="stable")
    key = key[order]
    fresh = np.concatenate([[True], key[1:] != key[:-1]])
    slots = np.arange(size)
    rank = np.empty(size, np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, slots, 0))
    tied = np.flatnonzero(~fresh | ~np.concatenate([fresh[1:], [True]]))
    while len(tied):
        at = order[tied]
        own, follow = rank[at], rank[np.minimum(at + depth, size - 1)]
        by = np.lexsort((follow, own))
        at, own, follow = at[by], own[by], follow[by]
        order[tied] = at
        fresh = np.concatenate([[True], (own[1:] != own[:-1]) | (follow[1:] != follow[:-1])])
        rank[at] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied = tied[~fresh | ~np.concatenate([fresh[1:], [True]])]
        depth *= 2
    return order


class FMIndex:
    """Counts and locates runs of symbols in a text; answers many searches at once."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self.levels, column = [], self.last
        for bit in reversed(range(int(symbols.max()).bit_length())):
            ones = (column >> bit & 1).astype(bool)
            self.levels.append((bit, len(column) - int(ones.sum()), np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)))
            column = np.concatenate([column[~ones], column[ones]])
        self.sampled = np.flatnonzero(order % SAMPLE_STEP == 0)
        self.samples = order[self.sampled]

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows of suffixes that start with ``symbol`` followed by a suffix sorted before ``row``."""
        low, high = np.zeros_like(row), row
        for bit, zeros, ones in self.levels:
            up = (symbol >> bit & 1).astype(bool)
            low = np.where(up, zeros + ones[low], low - ones[low])
            high = np.where(up, zeros + ones[high], high - ones[high])
        return self.before[symbol] + high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(phrase, first row, end row) of the phrases that occur; -1 on the left pads shorter ones."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[which, column]
            here = (symbol >= 0) & (symbol < len(self.before) - 1)
            low[here], high[here] = self.step(symbol[here], low[here]), self.step(symbol[here], high[here])
            high[symbol >= len(self.before) - 1] = 0
            found = high > low
            which, low, high = which[found], low[found], high[found]
        return which, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows: steps back to the next sampled position."""
        out, at, rows, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), rows.copy(), 0
        while len(rows):
            sample = np.minimum(np.searchsorted(self.sampled, rows), len(self.sampled) - 1)
            known = self.sampled[sample] == rows
            out[at[known]] = self.samples[sample[known]] + steps
            at, rows = at[~known], rows[~known]
            rows, steps = self.step(self.last[rows], rows), steps + 1
        return out


def occurrences(words: np.ndarray, bounds: np.ndarray, phrases: SimpleNamespace):
    """(phrase, first word) of every occurrence of a phrase within one document of a block."""
    if not len(words) or not len(phrases.vocabulary):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    number = np.minimum(np.searchsorted(phrases.vocabulary, words), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[number] == words
    # Runs of benchmark words that are long enough for a phrase; nothing else can match.
    cut = ~known
    cut[bounds[:-1][bounds[:-1] < len(words)]] = True
    run = np.cumsum(cut)
    long_enough = np.bincount(run, weights=known) >= phrases.lengths.min()
    kept = np.flatnonzero(known & long_enough[run])
    if not len(kept):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.diff(run[kept])) + 1
    symbols = np.append(np.insert(number[kept] + _FIRST_WORD, gaps, _GAP), _END)
    places = np.insert(kept, gaps, -1)
    index = FMIndex(symbols)
    which, low, high = index.search(phrases.words)
    count = high - low
    rows = np.arange(count.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) if len(low) else low
    return np.repeat(which, count), places[index.locate(rows)]


def _search(phrases_of):
    def search(batches):
        phrases, hasher, separators = phrases_of.value, RunHasher(), non_alphanumeric()
        for batch in batches:
            names = batch.schema.names
            for *columns, data, offsets in text_blocks([batch], *names, block_bytes=SHARD_BYTES):
                lowered = lower_ascii(data)
                starts, ends, bounds = word_bounds(lowered, offsets, separators)
                which, first = occurrences(hasher.words(lowered, starts, ends), bounds, phrases)
                hit = covered(first, first + phrases.lengths[which], len(starts))
                edge = np.zeros(len(starts) + 1, bool)
                edge[bounds] = True
                span_from = np.flatnonzero(hit & (~np.concatenate([[False], hit[:-1]]) | edge[:-1]))
                span_to = np.flatnonzero(hit & (~np.concatenate([hit[1:], [False]]) | edge[1:])) + 1
                doc = np.searchsorted(bounds, span_from, side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int32)) for x in (
                        span_from - bounds[doc], span_to - bounds[doc],
                        starts[span_from] - offsets[doc], ends[span_to - 1] - offsets[doc])],
                    ["first_word", "end_word", "start", "end"])
                pairs = np.unique(np.stack([np.searchsorted(bounds, first, side="right") - 1, which], axis=1), axis=0)
                items = [set() for _ in range(len(offsets) - 1)]
                for d, phrase in pairs:
                    items[d].update(phrases.items[phrases.first_item[phrase]:phrases.first_item[phrase + 1]])
                yield pa.record_batch(
                    [*columns, pa.array(np.diff(bounds), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(span_from, bounds).astype(np.int32)), spans),
                     pa.array([sorted({phrases.names[i] for i in found} - {None}) for found in items],
                              pa.list_(pa.string()))],
                    [*names, "_words", "_spans", "_items"])
    return search


def find_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``documents`` with n_words, hit_spans and hit_items: where benchmark windows occur, and of which items.

    Words are runs of ASCII letters and digits and of other scripts' characters,
    ASCII letters in lower case. A window is ``length`` consecutive words of an
    item, or the whole item if it is shorter; items without words never match.
    Spans give word and byte bounds, merged where they touch. Null texts have no
    words. A null item_id marks words but is not listed. Columns of
    ``documents`` named like the added ones are replaced.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_words", "hit_spans", "hit_items", "_words", "_spans", "_items")
    found = documents.withColumns({"n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast(SPANS),
                                   "hit_items": F.array().cast("array<string>")})
    for items in _parts(spark, benchmark):
        phrases = spark.sparkContext.broadcast(phrase_table(items, length))
        schema = found.withColumns({name: F.lit(None).cast(kind) for name, kind in (
            ("_words", "long"), ("_spans", SPANS), ("_items", "array<string>"))}).schema
        found = (found.mapInArrow(_search(phrases), schema)
                 .withColumns({"n_words": F.col("_words"), "hit_spans": F.concat("hit_spans", "_spans"),
                               "hit_items": F.array_union("hit_items", "_items")})
                 .drop("_words", "_spans", "_items"))
    return found


def _parts(spark: SparkSession, benchmark: DataFrame):
    """The items in parts of about PART_BYTES, by a hash of the text; at least one part."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) or 1
    for part in range(parts):
        yield [tuple(row) for row in items.where(
            F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()]


def hit_words(spans) -> F.Column:
    """The number of distinct words in spans, which may overlap when the benchmark came in several parts."""
    return F.size(F.array_distinct(F.flatten(F.transform(
        spans, lambda s: F.sequence(s["first_word"], s["end_word"] - 1))))).cast("long")


def remove_passages(documents: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``documents`` with every benchmark passage cut from the text; other documents stay as they are."""
    data = F.col("text").cast("binary")

    def cut(done, span):
        before = F.substring(data, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["kept"], before).alias("kept"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").cast("binary").alias("kept"))
    left = F.aggregate(F.array_sort("hit_spans"), start, cut,
                       lambda done: F.concat(done["kept"], F.substring(data, done["at"] + 1, F.octet_length(data))))
    found = find_passages(set_aside(documents, "text"), benchmark, length)
    found = found.withColumn("text", F.when(F.size("hit_spans") > 0, left.cast("string")).otherwise(F.col("text")))
    return put_back(found, documents.columns, ("text",))


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark windows of ten words, and of which items (as a digest)."""
    found = find_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    n_hit = hit_words(F.col("hit_spans"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hit_items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
