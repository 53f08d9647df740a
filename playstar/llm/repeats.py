"""Remove long byte strings that occur anywhere else, by prefix doubling within groups.

Suffixes are ranked by growing prefixes. The first rank is that of a short
prefix, and one suffix in every stretch of a string's length stands for its
neighbours, so only a small part of all positions is ever shuffled. Suffixes
whose rank is unique drop out. For the others Spark sorts the stretches by rank,
and within a rank their positions are ranked again by pairs of ranks, the prefix
doubling each time, until it has reached the string's length: positions that
still share a rank start the same string.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.llm.text import RunHasher, as_long, chosen_runs, covered, marks, owners, rows_with, scrambled, text_blocks
from playstar.sources.work import saved

STRING_BYTES = 200
GROUP_STRETCHES = 20_000
SORTED_BYTES = 2 << 20


def _first_ranks(length: int):
    """(rank, doc_id, positions): the prefixes of a quarter of the length that stand for their neighbours."""
    def rank(batches):
        hasher = RunHasher()
        for ids, data, offsets in text_blocks(batches, "doc_id"):
            at, ranks = chosen_runs(hasher, data, offsets, length // 4, length)
            doc = np.searchsorted(offsets, at, side="right") - 1
            order = np.lexsort((ranks, doc))
            doc, ranks = doc[order], ranks[order]
            fresh = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (ranks[1:] != ranks[:-1])])[:len(doc)])
            yield pa.record_batch(
                [as_long(ranks[fresh]), ids.take(pa.array(doc[fresh])),
                 pa.array(np.diff(np.append(fresh, len(doc))).astype(np.int32))], ["rank", "row", "positions"])
    return rank


def _listed(document: np.ndarray, ranks: np.ndarray, lists: pa.Array) -> np.ndarray:
    """True where a document's rank is in the same document's list."""
    owner, listed = owners(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    salt = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(ranks + document.astype(np.uint64) * salt, listed + owner.astype(np.uint64) * salt)


def _doubled(hasher: RunHasher, data: np.ndarray, length: int) -> np.ndarray:
    """Ranks of all positions by their next ``length`` bytes: pairs of half-length ranks, from a quarter up."""
    ranks, reach = hasher.windows(data, length // 4), length // 4
    while reach < length:
        offset = min(reach, length - reach)
        ranks = scrambled(ranks[:len(ranks) - offset] * np.uint64(3) + ranks[offset:]) if len(ranks) > offset else ranks[:0]
        reach += offset
    return ranks


def _stretches(length: int):
    """(rank, doc_id, start, text): the bytes of all strings that a repeated first rank stands for."""
    def cut(batches):
        hasher = RunHasher()
        for ids, lists, data, offsets in text_blocks(rows_with(batches, "ranks"), "row", "ranks"):
            first, last, ranks = marks(hasher, data, offsets, length // 4, length)
            doc = np.searchsorted(offsets, first, side="right") - 1
            alive = _listed(doc, ranks, lists)
            first, last, ranks, doc, raw = first[alive], last[alive], ranks[alive], doc[alive], data.tobytes()
            yield pa.record_batch(
                [as_long(ranks), ids.take(pa.array(doc)), pa.array(first - offsets[doc]),
                 pa.array([raw[a:b + length] for a, b in zip(first.tolist(), last.tolist())], pa.binary())],
                ["rank", "row", "start", "text"])
    return cut


def _strings(length: int, data: np.ndarray, offsets: np.ndarray, hasher: RunHasher):
    """(stretch, place, rank) of every string in a block of stretches."""
    ranks = _doubled(hasher, data, length)
    across = covered(np.maximum(offsets[1:] - length + 1, offsets[:-1]), offsets[1:], offsets[-1])[:len(ranks)]
    place = np.flatnonzero(~across)
    return np.searchsorted(offsets, place, side="right") - 1, place, ranks[place]


def _span_batch(ids: pa.Array, starts: pa.Array, offsets: np.ndarray, stretch: np.ndarray, place: np.ndarray, length: int):
    """(row, start, end) of the spans that the repeated strings of each stretch cover; unique text may lie between them."""
    apart = (stretch[1:] != stretch[:-1]) | (np.diff(place) > length)
    head = np.flatnonzero(np.concatenate([[True], apart])[:len(stretch)])
    tail = np.append(head[1:], len(stretch))[:len(head)] - 1
    stretch = stretch[head]
    shift = starts.to_numpy()[stretch] - offsets[stretch]
    return pa.record_batch([ids.take(pa.array(stretch)), pa.array(place[head] + shift),
                            pa.array(place[tail] + shift + length)], ["row", "start", "end"])


def _placed_strings(length: int):
    """(string, positions, row, start, end): the spans that each string covers in a stretch, and how often it starts there."""
    def place(batches):
        hasher = RunHasher()
        for ids, starts, data, offsets in text_blocks(batches, "row", "start"):
            stretch, at, strings = _strings(length, data, offsets, hasher)
            order = np.lexsort((strings, stretch))
            stretch, at, strings = stretch[order], at[order], strings[order]
            apart = (stretch[1:] != stretch[:-1]) | (strings[1:] != strings[:-1]) | (np.diff(at) > length)
            head = np.flatnonzero(np.concatenate([[True], apart])[:len(stretch)])
            positions = np.diff(np.append(head, len(stretch)))
            shift = starts.to_numpy()[stretch[head]] - offsets[stretch[head]]
            yield pa.record_batch(
                [as_long(strings[head]), pa.array(positions), ids.take(pa.array(stretch[head])), pa.array(at[head] + shift),
                 pa.array(at[head + positions - 1] + shift + length)], ["string", "positions", "row", "start", "end"])
    return place


def _shared_spans(length: int):
    """(doc_id, start, end) of repeated strings; the stretches come sorted by their first rank."""
    def spans(group: pa.Table, hasher: RunHasher):
        for ids, starts, data, offsets in text_blocks(group.combine_chunks().to_batches(), "row", "start",
                                                      block_bytes=1 << 40):
            stretch, place, ranks = _strings(length, data, offsets, hasher)
            order = np.argsort(ranks)
            same = ranks[order[1:]] == ranks[order[:-1]]
            shared = np.zeros(len(place), bool)
            shared[order[1:][same]] = shared[order[:-1][same]] = True
            yield _span_batch(ids, starts, offsets, stretch[shared], place[shared], length)

    def find(batches):
        hasher, waiting, size = RunHasher(), [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 2_000):
                part = batch.slice(at, 2_000)
                waiting.append(part)
                size += part.column("text").nbytes
                if size < SORTED_BYTES:
                    continue
                table = pa.Table.from_batches(waiting)
                ranks = table.column("rank").to_numpy()
                whole = int(np.searchsorted(ranks, ranks[-1]))
                if whole:
                    yield from spans(table.slice(0, whole), hasher)
                    waiting = table.slice(whole).to_batches()
                    size = sum(x.column("text").nbytes for x in waiting)
        if waiting:
            yield from spans(pa.Table.from_batches(waiting), hasher)
    return find


def _removal(batches):
    for ids, spans, data, offsets in text_blocks(batches, "doc_id", "spans"):
        flat, owner = spans.flatten(), owners(spans.offsets.to_numpy())
        gone = covered(flat.field("start").to_numpy() + offsets[owner], flat.field("end").to_numpy() + offsets[owner],
                       len(data))
        head = gone.copy()
        head[1:] &= ~gone[:-1]
        head[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
        removed, runs = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, head))
        kept = data[~gone].tobytes()
        left = offsets - removed
        yield pa.record_batch(
            [ids, pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs)),
             pa.array([kept[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist())], pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(documents: DataFrame, length: int = STRING_BYTES,
                            group_stretches: int = GROUP_STRETCHES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) of every document, without strings of ``length`` bytes found elsewhere.

    A string counts as repeated if it also starts at any other place, in the
    same document too; every byte under one goes, from all its places. Null
    texts are empty. Document ids must be unique, as rows are matched by them.
    A first rank with more than ``group_stretches`` stretches is too large to be
    sorted in one task: Spark counts its strings instead, and each stretch meets
    only the strings that it has itself.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = documents.withColumnRenamed("doc_id", "row")
    ranks = saved(documents.mapInArrow(_first_ranks(length), "rank long, row long, positions int"))
    shared = (ranks.groupBy("rank").agg(F.sum("positions").alias("positions")).where("positions > 1")
              .select("rank", (F.col("positions") > group_stretches).alias("large")))
    alive = ranks.join(shared, "rank").groupBy("row").agg(
        F.collect_list(F.when(~F.col("large"), F.col("rank"))).alias("small_ranks"),
        F.collect_list(F.when(F.col("large"), F.col("rank"))).alias("large_ranks"))

    def stretches(kind: str) -> DataFrame:
        some = F.when(F.size(kind) > 0, F.col(kind)).alias("ranks")
        return rows.join(alive, "row", "left").select("row", "text", some).mapInArrow(
            _stretches(length), "rank long, row long, start long, text binary")

    spans = (stretches("small_ranks").repartition("rank").sortWithinPartitions("rank")
             .mapInArrow(_shared_spans(length), "row long, start long, end long"))
    placed = stretches("large_ranks").select("row", "start", "text").mapInArrow(
        _placed_strings(length), "string long, positions long, row long, start long, end long")
    repeated = placed.groupBy("string").agg(F.sum("positions").alias("positions")).where("positions > 1")
    spans = spans.unionByName(placed.join(repeated, "string", "left_semi").select("row", "start", "end"))
    found = spans.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    nothing = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return (rows.join(found, "row", "left")
            .select(F.col("row").alias("doc_id"), "text", F.coalesce("spans", nothing).alias("spans"))
            .mapInArrow(_removal, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many lie in strings of 200 bytes found elsewhere too, and a digest of the rest."""
    kept = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
