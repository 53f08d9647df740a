"""Splits documents into shards of near equal size that never part equal texts (DataFrame functions only).

Documents with equal texts form a group. The groups stand in the order of their
texts' hashes, and each shard takes the next groups until one more would exceed its
capacity. The capacity is the smallest with which the shards hold everything, so the
largest shard is as small as this order allows.

A binary search over capacities needs the place where a shard of a given capacity
ends, for many capacities. The driver answers that from a summary of all places
where groups end, a few tens of thousands of ranges at any size of the input, and has
Spark summarise the parts still in question more finely until every answer is exact.
"""

from __future__ import annotations

from bisect import bisect_right
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from playstar.sources.work import saved

FIRST_RANGES = 1 << 16
FINER = 64
BLOCK_ROWS = 1 << 17


def text_key(text: str = "text") -> Column:
    """What groups documents of equal text and orders the groups; null counts as empty."""
    return F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def shard_of(key: Column, last_keys: list[str]) -> Column:
    """The number of the shard that a group belongs to, given the last key of every shard but the last."""
    shard = F.lit(0)
    for last in last_keys:
        shard = shard + (key > last).cast("int")
    return shard


class _Summary:
    """The ends of groups in ranges: the first and last end of each range that has any."""

    def __init__(self, ranges: list, shards: int, total: int):
        self.firsts, self.lasts = zip(*ranges)
        self.shards, self.total = shards, total

    def ends(self, capacity: int, surely: bool) -> list[int]:
        """Where each shard ends: at least there if ``surely``, otherwise at most there."""
        found, at = [], 0
        for _ in range(self.shards):
            limit = at + capacity
            i = bisect_right(self.firsts, limit) - 1
            if i >= 0:
                at = self.lasts[i] if self.lasts[i] <= limit else self.firsts[i] if surely else limit
            found.append(at)
        return found

    def least(self, low: int, high: int, surely: bool) -> int:
        """The least capacity above ``low`` that is enough, if any below ``high`` is."""
        while low + 1 < high:
            middle = (low + high) // 2
            if self.ends(middle, surely)[-1] >= self.total:
                high = middle
            else:
                low = middle
        return high


def _shard_ends(groups: DataFrame, shards: int) -> list[int]:
    """The ends of the shards with the smallest capacity, from the ends of all groups."""
    total, largest = groups.agg(F.max("end"), F.max("bytes")).first()
    low, high = max(largest, ceil(total / shards)) - 1, ceil(total / shards) + largest
    step, windows = ceil(total / FIRST_RANGES), [(0, total)]
    while True:
        inside = F.lit(False)
        for first, last in windows:
            inside = inside | F.col("end").between(first, last)
        ranges = (groups.where(inside).groupBy(F.floor(F.col("end") / step).alias("range"))
                  .agg(F.min("end").alias("first"), F.max("end").alias("last")).select("first", "last").collect())
        summary = _Summary(sorted(map(tuple, ranges)), shards, total)
        high = summary.least(low, high, surely=True)
        low = summary.least(low, high, surely=False) - 1
        if step == 1:
            return summary.ends(high, surely=True)
        windows = sorted(set(zip(summary.ends(low + 1, surely=True), summary.ends(high, surely=False))))
        step = ceil(step / FINER)


def last_keys(docs: DataFrame, shards: int) -> list[str]:
    """The key of the last group of every shard but the last; ``docs`` has columns key and size.

    There are fewer keys when there are fewer groups than shards; shards without groups stay empty.
    """
    groups = saved(docs.groupBy("key").agg(F.sum("size").alias("bytes")))
    count = groups.count()
    if not count:
        return []
    # Hashes are spread evenly, so their first 32 bits cut the ordered groups into blocks of similar size.
    blocks = ceil(count / BLOCK_ROWS)
    block = F.floor(F.conv(F.substring("key", 1, 8), 16, 10).cast("long") * blocks / F.lit(1 << 32))
    groups = groups.withColumn("block", block)
    before = (groups.groupBy("block").agg(F.sum("bytes").alias("block_bytes"))
              .select("block", (F.sum("block_bytes").over(Window.orderBy("block")) - F.col("block_bytes")).alias("before")))
    running = F.sum("bytes").over(Window.partitionBy("block").orderBy("key"))
    placed = saved(groups.join(before, "block").select("key", "bytes", (F.col("before") + running).alias("end")))
    ends = _shard_ends(placed, shards)[:-1]
    return sorted(row["key"] for row in placed.where(F.col("end").isin(ends)).select("key").collect())


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and its slot there, without gaps from 0.

    A document's size is that of its text in UTF-8 plus 8 bytes for its length and
    id; null texts have none. Repeated rows are documents of their own and stay in
    one shard, as all equal texts do. One text with many copies may make its shard
    larger than the others, however many rows it has; no task handles it alone. An
    empty table gives no rows. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = saved(docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                             text_key().alias("key"), F.monotonically_increasing_id().alias("row")))
    placed = rows.select("doc_id", "size", "text_crc32", shard_of(F.col("key"), last_keys(rows, shards)).alias("shard"), "row",
                         F.floor(F.col("row") / BLOCK_ROWS).alias("block"))
    before = (placed.groupBy("shard", "block").count()
              .select("shard", "block", (F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")).alias("before")))
    in_block = F.row_number().over(Window.partitionBy("shard", "block").orderBy("row"))
    return (placed.withColumn("in_block", in_block).join(before, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("in_block") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
