"""Find documents whose word shingles overlap, by a prefix join over groups of documents.

Shingles are put in one global order, those that many documents share last. Two
sets can only be similar enough if the beginnings of their ordered lists share
a shingle. Documents with equal sets count as one; those with equal beginnings
and sizes form a group, and only groups are joined. Members are then verified by
their whole sets.

Groups of thousands of near copies would make millions of pairs. So each
document is first verified against a few likely neighbours; after that, only
pairs that are not connected yet are formed, and only if small sketches of both
sets allow enough similarity. No link that joins two groups is lost.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from playstar.llm.text import RunHasher, as_long, lower_ascii, owners, scrambled, spaces, text_blocks, word_bounds
from playstar.operators.graph import connected_components
from playstar.sources.work import saved

COMMON_SHINGLES = 500_000
_COUNTED = np.uint64((1 << 64) * 3 // 10)
_WORD_BITS = 64
_SKETCH_WORDS = 8


def shingle_sets(data: np.ndarray, offsets: np.ndarray, hasher: RunHasher, length: int):
    """(document, hash) of the distinct shingles of a block, sorted by both.

    A document with fewer words than ``length`` has one shingle of all of them,
    one without words has none.
    """
    data = lower_ascii(data)
    starts, ends, bounds = word_bounds(data, offsets, spaces())
    words = hasher.words(data, starts, ends)
    windows, count = hasher.windows(words, length), np.diff(bounds)
    place = np.flatnonzero(np.arange(len(windows)) + length <= np.repeat(bounds[1:], count)[:len(windows)])
    short = np.flatnonzero((count > 0) & (count < length))
    whole = hasher.runs(hasher.sums(words), bounds[short], bounds[short + 1]) ^ count[short].astype(np.uint64)
    document = np.concatenate([owners(bounds)[place], short])
    hashes = np.concatenate([windows[place], whole])
    order = np.lexsort((hashes, document))
    document, hashes = document[order], hashes[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (document[1:] != document[:-1]) | (hashes[1:] != hashes[:-1])
    return document[fresh], hashes[fresh]


def _common(length: int):
    """(shingle, documents) of shingles that several documents of a task have."""
    def count(batches):
        hasher, seen = RunHasher(), [np.zeros(0, np.uint64)]
        for data, offsets in text_blocks(batches):
            _, hashes = shingle_sets(data, offsets, hasher, length)
            seen.append(hashes[hashes < _COUNTED])
        hashes, documents = np.unique(np.concatenate(seen), return_counts=True)
        repeated = documents > 1
        yield pa.record_batch([as_long(hashes[repeated]), pa.array(documents[repeated])], ["shingle", "documents"])
    return count


def _prefixes(length: int, common, numerator: int, denominator: int):
    """Per document: the size and two checksums of its set, and the ordered beginning that a partner must touch."""
    def describe(batches):
        hasher, late = RunHasher(), common.value
        for ids, data, offsets in text_blocks(batches, "doc_id"):
            document, hashes = shingle_sets(data, offsets, hasher, length)
            place = np.minimum(np.searchsorted(late, hashes), max(len(late) - 1, 0))
            is_late = late[place] == hashes if len(late) else np.zeros(len(hashes), bool)
            bounds = np.searchsorted(document, np.arange(len(ids) + 1))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(scrambled(hashes ^ np.uint64(salt)))])
                    for salt in (0x5851F42D4C957F2D, 0x14057B7EF767814F)]
            size = np.diff(bounds)
            ordered = hashes[np.lexsort((hashes, is_late, document))]
            needed = -(-size * numerator // denominator)
            prefix = np.where(size > 0, size - needed + 1, 0)
            inside = np.arange(len(hashes)) - np.repeat(bounds[:-1], size) < np.repeat(prefix, size)
            # One parity bit or more for each shingle, a power of two, so that sets of all lengths are told apart.
            width = 1 << np.ceil(np.log2(np.maximum(size, _SKETCH_WORDS * _WORD_BITS))).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(width)])
            bit = ends[document] + (scrambled(hashes) >> np.uint64(1)).astype(np.int64) % width[document]
            parity = np.packbits(np.bincount(bit, minlength=ends[-1]) % 2 == 1).view(np.int64)
            yield pa.record_batch(
                [ids, pa.array(size),
                 pa.ListArray.from_arrays(pa.array((ends // _WORD_BITS).astype(np.int32)), pa.array(parity)),
                 *(as_long(x[bounds[1:]] - x[bounds[:-1]]) for x in sums),
                 pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]).astype(np.int32)),
                                          as_long(ordered[inside]))],
                ["doc_id", "size", "parity", "sum1", "sum2", "prefix"])
    return describe


def _sets(length: int):
    def describe(batches):
        hasher = RunHasher()
        for ids, data, offsets in text_blocks(batches, "doc_id"):
            document, hashes = shingle_sets(data, offsets, hasher, length)
            bounds = np.searchsorted(document, np.arange(len(ids) + 1))
            yield pa.record_batch([ids, pa.array([hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])],
                                                 pa.binary())], ["doc_id", "shingles"])
    return describe


def _similar(numerator: int, denominator: int):
    def verify(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                union = len(np.unique(np.concatenate([a, b])))
                keep.append(denominator * (len(a) + len(b) - union) >= numerator * union)
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))
    return verify


def similar_documents(documents: DataFrame, length: int = 5, numerator: int = 4, denominator: int = 5) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked by a Jaccard similarity of numerator/denominator or more.

    ``component_id`` is the smallest doc_id reachable by links, the document
    itself included. Words are separated by ASCII white space; ASCII letters
    count as lower case. Texts without words, and null ones, have no shingles
    and no links.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The order of shingles only affects speed, so a bounded list of the most common ones is enough.
    counted = (documents.select("text").mapInArrow(_common(length), "shingle long, documents long")
               .groupBy("shingle").agg(F.sum("documents").alias("documents"))
               .orderBy(F.desc("documents"), "shingle").limit(COMMON_SHINGLES).select("shingle").toArrow())
    common = spark.sparkContext.broadcast(np.sort(counted.column(0).to_numpy().view(np.uint64)))
    described = saved(documents.mapInArrow(_prefixes(length, common, numerator, denominator),
                                           "doc_id long, size long, parity array<long>, sum1 long, sum2 long, prefix array<long>"))
    same_set = ["size", "sum1", "sum2"]
    leaders = described.where("size > 0").groupBy(*same_set).agg(F.min("doc_id").alias("leader"))
    leading = described.join(leaders.select(F.col("leader").alias("doc_id")), "doc_id")
    members = saved(leading.select("doc_id", "size", "parity", F.xxhash64("size", "prefix").alias("group")))
    groups = members.groupBy("group").agg(F.min("doc_id").alias("doc_id")).select("doc_id")
    # A shingle that only one group begins with can't make a pair; without those the table is small.
    entries = (described.join(groups, "doc_id").select("doc_id", "size", F.posexplode("prefix").alias("at", "shingle"))
               .withColumn("groups", F.count("*").over(Window.partitionBy("shingle"))).where("groups > 1"))
    # The text that others were copied from shares more of its shingles than any copy does.
    shared = F.sum("groups").over(Window.partitionBy("doc_id")) / F.col("size")
    entries = saved(entries.join(members.select("doc_id", "group"), "doc_id").withColumn("shared", shared).drop("groups"))

    def close(pairs: DataFrame) -> DataFrame:
        """Pairs that may be similar: sets differ in at least as many shingles as their parity bits do."""
        for end, side in (("src", "a"), ("dst", "b")):
            pairs = pairs.join(members.select(F.col("doc_id").alias(end), F.col("size").alias(f"size_{side}"),
                                              F.col("parity").alias(f"parity_{side}")), end)
        pairs = pairs.where((F.col("size_a") * denominator >= F.col("size_b") * numerator)
                            & (F.col("size_b") * denominator >= F.col("size_a") * numerator))
        short = F.least(F.size("parity_a"), F.size("parity_b"))
        a, b = F.col("parity_a"), F.col("parity_b")
        for _ in range(ceil(log2(denominator / numerator))):
            a, b = _folded(a, short), _folded(b, short)
        differing = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                                F.lit(0), lambda total, bits: total + bits)
        return saved(pairs.where(differing * (numerator + denominator)
                                 <= (F.col("size_a") + F.col("size_b")) * (denominator - numerator)).select("src", "dst"))

    likely = close(_neighbours(entries, "shingle").unionByName(
        _neighbours(members.withColumn("shared", F.lit(0)), "group")).distinct())
    sets = None

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar enough; reads only texts that no earlier call has read."""
        nonlocal sets
        wanted = pairs.select(F.col("src").alias("doc_id")).unionByName(pairs.select(F.col("dst").alias("doc_id"))).distinct()
        wanted = wanted if sets is None else wanted.join(sets, "doc_id", "left_anti")
        if not wanted.isEmpty():
            more = saved(documents.join(wanted, "doc_id").mapInArrow(_sets(length), "doc_id long, shingles binary"))
            sets = more if sets is None else sets.unionByName(more)
        if sets is None:
            return pairs
        a, b = (sets.select(F.col("doc_id").alias(end), F.col("shingles").alias(f"shingles_{side}"))
                for end, side in (("src", "a"), ("dst", "b")))
        return saved(pairs.join(a, "src").join(b, "dst").select("src", "dst", "shingles_a", "shingles_b")
                     .mapInArrow(_similar(numerator, denominator), "src long, dst long"))

    links = verified(likely)
    nodes = members.select(F.col("doc_id").alias("node"))
    parts = saved(connected_components(links, nodes))
    links = links.unionByName(verified(close(_unconnected(entries, members, parts, numerator, denominator))))
    joined = connected_components(links, nodes)
    return (described.select("doc_id", *same_set).join(leaders, same_set, "left")
            .join(joined.withColumnRenamed("node", "leader"), "leader", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", "leader", "doc_id").alias("component_id")))


def _folded(parity: Column, words: Column) -> Column:
    """Parity bits over half as many buckets, if there are more than ``words`` words of them."""
    half = (F.size(parity) / 2).cast("int")
    return F.when(F.size(parity) > words, F.zip_with(
        F.slice(parity, 1, half), F.slice(parity, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(parity)


def _neighbours(table: DataFrame, key: str) -> DataFrame:
    """(src, dst): each document with the likely original under ``key`` and with those before it in three orders.

    The orders, by size and two random ones, are the same under all keys, so
    near copies, which share many, make few pairs. The original, the document
    that shares most with others, connects copies that differ too much from
    each other.
    """
    orders = [F.struct("size", "doc_id"), F.xxhash64("doc_id"), F.xxhash64("doc_id", F.lit(1))]
    original = F.first("doc_id").over(Window.partitionBy(key).orderBy(F.desc("shared"), "doc_id"))
    before = F.array(original, *(F.lag("doc_id").over(Window.partitionBy(key).orderBy(order)) for order in orders))
    return (table.select("doc_id", before.alias("before")).select("doc_id", F.explode("before").alias("other"))
            .where("other != doc_id")
            .select(F.least("other", "doc_id").alias("src"), F.greatest("other", "doc_id").alias("dst")))


def _sketch(parity: str) -> Column:
    """Parity bits over a fixed number of buckets, small enough to travel with every shingle."""
    return F.transform(F.sequence(F.lit(0), F.lit(_SKETCH_WORDS - 1)), lambda word: F.aggregate(
        F.filter(parity, lambda _, place: place % _SKETCH_WORDS == word), F.lit(0).cast("long"),
        lambda total, bits: total.bitwiseXOR(bits)))


def _across(table: DataFrame, key: str, end: Column, numerator: int, denominator: int) -> DataFrame:
    """(a, b): pairs of ``end`` structs that share ``key`` but not their component, which comes first in them.

    Under each key, rows outside its most frequent component meet all others,
    so a large connected group costs no pairs. Pairs whose sizes or sketches
    rule out enough similarity are never made; a null sketch rules out nothing.
    """
    split = (table.groupBy(key).agg(F.mode("component", deterministic=True).alias("main"), F.min("component").alias("low"),
                                    F.max("component").alias("high")).where("low < high").select(key, "main"))
    table = table.join(split, key).select(key, "component", "main", "size", "sketch", end.alias("end"))
    left, right = table.where("component != main").alias("a"), table.alias("b")
    differing = sum(F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(_SKETCH_WORDS))
    pairs = left.join(right, (F.col(f"a.{key}") == F.col(f"b.{key}"))
                      & ((F.col("b.component") == F.col("b.main")) | (F.col("a.component") < F.col("b.component")))
                      & (denominator * F.col("a.size") >= numerator * F.col("b.size"))
                      & (denominator * F.col("b.size") >= numerator * F.col("a.size"))
                      & (F.coalesce(differing, F.lit(0)) * (numerator + denominator)
                         <= (F.col("a.size") + F.col("b.size")) * (denominator - numerator)))
    return pairs.select(F.least("a.end", "b.end").alias("a"), F.greatest("a.end", "b.end").alias("b"))


def _unconnected(entries: DataFrame, members: DataFrame, parts: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """(src, dst): all candidate pairs of documents that no links connect yet."""
    placed = members.select("group", "doc_id").join(parts.withColumnRenamed("node", "doc_id"), "doc_id")
    sketched = members.select("doc_id", "size", _sketch("parity").alias("sketch")).join(placed, "doc_id")
    # Only a group's single member can speak for it.
    alone = sketched.groupBy("group", "component").agg(F.when(F.count("*") == 1, F.first("sketch")).alias("sketch"))
    ends = entries.drop("doc_id", "shared").join(alone, "group")
    pairs = _across(ends, "shingle", F.struct("component", "group", "size", "at"), numerator, denominator)
    # What follows the last shared shingle bounds the overlap that two groups can still reach.
    pairs = (pairs.groupBy(*(F.col(f"{side}.{name}").alias(f"{name}_{side}") for side in "ab"
                             for name in ("component", "group", "size")))
             .agg(F.count("*").alias("common"),
                  F.min(F.least(F.expr("a.size - a.at"), F.expr("b.size - b.at"))).alias("rest"))
             .where((F.col("common") + F.col("rest") - 1) * (numerator + denominator)
                    >= (F.col("size_a") + F.col("size_b")) * numerator))
    for side in "ab":
        pairs = pairs.join(placed.toDF(*(f"{name}_{side}" for name in placed.columns)),
                           [f"group_{side}", f"component_{side}"])
    inside = _across(sketched, "group", F.struct("component", "doc_id"), numerator, denominator)
    return (pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
            .unionByName(inside.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")))
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct())


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: shingles of four words, similarity of 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), length=4, numerator=17, denominator=20)
