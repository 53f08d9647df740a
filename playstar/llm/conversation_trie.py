"""A trie of conversations: which turns they share from the start, and how many words that saves.

Every turn is known by a hash of its role and text, so a conversation is a path of
hashes. Conversations are sorted by path and dealt to shards of neighbours. A shard
numbers its turns and inserts its paths into a ternary search tree, the middle one
first, so that the tree is balanced. One pass from the last node to the first adds up
members, leaves and savings without recursion.

Only nodes on a shard's first or last path can continue in another shard. They stay
open, and neighbouring shards are merged in groups until every node is closed. A group
of equal conversations may thus fill many shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from playstar.sources.work import saved

SHARD_TURNS = 100_000
MERGED_SHARDS = 256
ID_BYTES = 16
_NONE = np.iinfo(np.int64).max

_NODE = ("conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, first_end long, "
         "words long, key binary, parent_key binary, parent_conv_id long, open boolean, first_path boolean, last_path boolean, shard long")
_COLUMNS = [field.split()[0] for field in _NODE.split(", ")]


def conversation_turns(conversations: DataFrame) -> DataFrame:
    """conv_id and its ``turns`` in order, each with the id and the number of words of its text.

    Turns are ordered by turn (null first), those of the same turn by role, then by how
    the text begins. A null role or text counts as empty. Other columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn_id = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    turn = F.struct("turn", role.alias("role"), F.substring(text, 1, 32).alias("start"), turn_id.alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    return (conversations.select("conv_id", turn.alias("turn")).groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["id"].alias("id"), t["words"].alias("words"))).alias("turns")))


def _median_first(count: int) -> Iterator[int]:
    """0 to count - 1, the middle of every range before its halves."""
    ranges = [(0, count)]
    while ranges:
        first, end = ranges.pop()
        if first < end:
            middle = (first + end) // 2
            yield middle
            ranges += [(middle + 1, end), (first, middle)]


class _SearchTree:
    """A ternary search tree of turn numbers. Node 0 is the start of all conversations."""

    def __init__(self):
        self.turn, self.lower, self.higher, self.child, self.parent, self.depth = [-1], [0], [0], [0], [0], [0]
        self.words, self.members, self.least, self.end = [0], [0], [_NONE], [_NONE]

    def _new(self, turn: int, parent: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.lower, 0), (self.higher, 0), (self.child, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.words, words), (self.members, 0), (self.least, _NONE), (self.end, _NONE)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], words: list[int], members: int, least: int) -> list[int]:
        """Add the members of one path; returns its nodes from node 0 on."""
        path = [0]
        for turn, count in zip(turns, words):
            parent = path[-1]
            node, link, at = self.child[parent], self.child, parent
            while node and self.turn[node] != turn:
                link, at = (self.lower if turn < self.turn[node] else self.higher), node
                node = link[at]
            if not node:
                node = link[at] = self._new(turn, parent, count)
            path.append(node)
        for node in path:
            self.members[node] += members
            self.least[node] = min(self.least[node], least)
        self.end[path[-1]] = least
        return path


def _path_keys(path: bytes) -> list[bytes]:
    """A name for each beginning of a path that is the same in all shards."""
    keys = [b""]
    for start in range(0, len(path), ID_BYTES):
        keys.append(hashlib.blake2b(keys[-1] + path[start:start + ID_BYTES], digest_size=ID_BYTES).digest())
    return keys


def _shard_nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nodes of one shard, given conversations in the order of their paths, then of their ids."""
    parts = list(frames)
    rows = pd.concat(parts) if parts else pd.DataFrame()
    if rows.empty:
        return
    paths, convs = rows["path"].tolist(), rows["conv_id"].tolist()
    firsts = [i for i, path in enumerate(paths) if not i or path != paths[i - 1]]
    members = np.diff([*firsts, len(paths)]).tolist()
    distinct = [paths[i] for i in firsts]
    lengths = np.cumsum([0, *(len(path) // ID_BYTES for path in distinct)])
    ids = np.frombuffer(b"".join(distinct), f"S{ID_BYTES}")
    turns = np.unique(ids, return_inverse=True)[1].tolist()
    tree, outer = _SearchTree(), {}
    all_words = rows["words"].tolist()
    for i in _median_first(len(distinct)):
        path = tree.insert(turns[lengths[i]:lengths[i + 1]], all_words[firsts[i]], members[i], convs[firsts[i]])
        if i in (0, len(distinct) - 1):
            outer[i] = path
    keys = {}
    for i, path in outer.items():
        keys |= zip(path, _path_keys(distinct[i]))
    count = len(tree.turn)
    children, leaves, savings = [0] * count, [0] * count, [0] * count
    for node in range(count - 1, 0, -1):
        if node not in keys:
            leaves[node] += not children[node]
            savings[node] += (tree.members[node] - 1) * tree.words[node]
            parent = tree.parent[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            savings[parent] += savings[node]
    first_path, last_path = set(outer[0]), set(outer[len(distinct) - 1])
    parents = [tree.parent[node] if node else None for node in range(count)]
    yield pd.DataFrame({
        "conv_id": tree.least, "depth": tree.depth, "n_convs": tree.members, "n_children": children, "n_leaves": leaves,
        "saved_tokens": savings, "first_end": tree.end, "words": tree.words, "key": [keys.get(node) for node in range(count)],
        "parent_key": [keys.get(parent) for parent in parents],
        "parent_conv_id": pd.array([None if parent is None or parent in keys else tree.least[parent] for parent in parents], "Int64"),
        "open": [node in keys for node in range(count)], "first_path": [node in first_path for node in range(count)],
        "last_path": [node in last_path for node in range(count)], "shard": int(rows["shard"].iloc[0])})


def _merged(rows: pd.DataFrame, last_round: bool) -> pd.DataFrame:
    """Merge the open nodes of neighbouring shards; those on the group's first and last path stay open."""
    rows = rows.assign(first_path=rows["first_path"] & (rows["shard"] == rows["shard"].min()),
                       last_path=rows["last_path"] & (rows["shard"] == rows["shard"].max()))
    sums = {name: (name, how) for how, names in {
        "sum": ("n_convs", "n_children", "n_leaves", "saved_tokens"), "min": ("conv_id", "first_end", "shard"),
        "first": ("depth", "words", "parent_key"), "max": ("first_path", "last_path")}.items() for name in names}
    nodes = rows.groupby("key", sort=False).agg(**sums).reset_index().sort_values("depth", ascending=False)
    nodes["open"] = (nodes["first_path"] | nodes["last_path"]) & (not last_round)
    nodes["parent_conv_id"] = pd.array([None] * len(nodes), "Int64")
    nodes["shard"] //= MERGED_SHARDS
    found = {row["key"]: row for row in nodes.to_dict("records")}
    for node in found.values():
        if node["open"]:
            continue
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if node["depth"]:
            parent = found[node["parent_key"]]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    return pd.DataFrame(list(found.values()))[_COLUMNS].astype({"parent_conv_id": "Int64"})


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    return _merged(rows, last_round=False)


def _merge_last(rows: pd.DataFrame) -> pd.DataFrame:
    return _merged(rows, last_round=True)


def _end_digests(paths: DataFrame) -> DataFrame:
    """first_end, the least id of conversations that are equal, and the digest of all their ids in order.

    Ids are joined in blocks, which one task per group then reads one by one, as a
    digest has to be computed in order.
    """
    def digests(frames):
        group = first = digest = None
        for frame in frames:
            done = []
            for path, least, text in zip(frame["path_id"], frame["first_end"], frame["ids"]):
                if path == group:
                    digest.update(b"," + text.encode())
                    continue
                if group is not None:
                    done.append((first, digest.hexdigest()))
                group, first, digest = path, least, hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=["first_end", "ends_sha256"])
        if group is not None:
            yield pd.DataFrame([(first, digest.hexdigest())], columns=["first_end", "ends_sha256"])

    blocks = (paths.groupBy(F.md5("path").alias("path_id"), F.shiftright("conv_id", 16).alias("block"))
              .agg(F.min("conv_id").alias("first_end"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (blocks.repartition("path_id").sortWithinPartitions("path_id", "block")
            .mapInPandas(digests, "first_end long, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, given conv_id and turns as by ``conversation_turns``.

    Conversations that start with a node's turns are its members; all are members of
    the start, which has no turns (depth 0), even those without turns. Returns per node:

    * conv_id (the smallest member), depth, parent_conv_id (null for the start);
    * n_convs (members), n_children, n_leaves (nodes without children in its subtree);
    * saved_tokens: words that need not be repeated, over its subtree: those of each
      node's last turn times its members but one;
    * ends_sha256: a digest of the ids, in order and joined by commas, of members that end here.

    Ids must be distinct. An empty table gives no rows. A task holds about 100,000 turns,
    but always whole conversations.
    """
    ids = F.array_join(F.transform("turns", lambda turn: F.hex(turn["id"])), "")
    paths = saved(conversations.select("conv_id", F.unhex(ids).alias("path"), F.col("turns.words").cast("array<long>").alias("words")))
    turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 1
    shards = paths.repartitionByRange(ceil(turns / SHARD_TURNS), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = saved(shards.withColumn("shard", F.spark_partition_id().cast("long")).mapInPandas(_shard_nodes, _NODE))
    closed, open_nodes = [nodes.where("not open")], nodes.where("open")
    while True:
        last_round = (open_nodes.agg(F.max("shard")).first()[0] or 0) < MERGED_SHARDS
        merge = _merge_last if last_round else _merge
        merged = saved(open_nodes.groupBy(F.floor(F.col("shard") / MERGED_SHARDS)).applyInPandas(merge, _NODE))
        closed.append(merged.where("not open"))
        if last_round:
            break
        open_nodes = merged.where("open")
    every = closed[0]
    for more in closed[1:]:
        every = every.unionByName(more)
    parents = every.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("merged_parent"))
    return (every.join(parents, "parent_key", "left").join(_end_digests(paths), "first_end", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
