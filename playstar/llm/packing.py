"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents become pieces of at most one sequence. Packing is hierarchical: every
task best-fits its own pieces, nearly full sequences are done, and the underfull
ones go on as items of the next round with fewer tasks, until one task's worth
is left. A sequence carries its pieces along, at most one per token, so nothing
has to be joined back.
"""

from __future__ import annotations

import json
import math
import os
import re
import struct
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

CAPACITY = 1024
TASK_ITEMS = 100_000
CACHED_CHUNKS = 400_000
PIECE = "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint>"
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


#: How byte-level BPE vocabularies of this family split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by its tokens' bytes; its text form writes unprintable bytes as characters from 256 up."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): number for token, number in vocabulary.items()}


class ChunkTokenizer:
    """Token ids of whole texts, as unsigned 32-bit integers in little-endian bytes.

    A byte-level BPE vocabulary never joins the end of a word to the white
    space after it, so a text is tokenised by chunks (white space and the word
    after it), and a chunk only once: the first ``CACHED_CHUNKS`` distinct ones,
    which hold all frequent words, stay in the cache. New chunks are mostly rare
    words, which tiktoken merges several times faster than tokenizers does; the
    latter still handles chunks that may hold one of the vocabulary's special tokens.
    """

    def __init__(self, vocabulary: bytes):
        import tiktoken
        from tokenizers import Tokenizer

        description = json.loads(vocabulary)
        special = {token["content"]: token["id"] for token in description["added_tokens"]}
        ranks = merge_ranks({t: i for t, i in description["model"]["vocab"].items() if t not in special})
        self.merge = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.whole = Tokenizer.from_buffer(vocabulary)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)").search
        self.split = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
        self.known: dict[str, bytes] = {}

    def _chunk_ids(self, chunk: str) -> bytes:
        ids = self.whole.encode(chunk, add_special_tokens=False).ids if self.special(chunk) else self.merge(chunk)
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, texts: list[str]) -> list[bytes]:
        chunks = [self.split(text) for text in texts]
        fresh = set().union(*chunks).difference(self.known)
        for chunk in fresh:
            self.known[chunk] = self._chunk_ids(chunk)
        out = [b"".join(map(self.known.__getitem__, found)) for found in chunks]
        if len(self.known) > CACHED_CHUNKS:
            for chunk in fresh:
                del self.known[chunk]
        return out


def pieces(documents: DataFrame, vocabulary: bytes, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the token ids of each text plus ``end_id``, cut where too long.

    Only documents longer than ``capacity`` are cut; their first piece takes the
    remainder, so all others are full. A null text counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(SimpleNamespace(vocabulary=vocabulary, tokenizer=None))
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        # The broadcast value outlives a task in its worker process, and with it the cache.
        if shared.value.tokenizer is None:
            shared.value.tokenizer = ChunkTokenizer(shared.value.vocabulary)
        tokenizer = shared.value.tokenizer
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = []
                texts = [text or "" for text in part.column("text").to_pylist()]
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.ids(texts)):
                    ids += end
                    size = len(ids) // 4
                    bounds = [0, *range(size - (size - 1) // capacity * capacity, size + 1, capacity)]
                    rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                             for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                columns = zip(*rows)
                yield pa.record_batch(
                    [pa.array(column, kind) for column, kind in
                     zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that still holds it.

    Bins are kept by the room they have left, and a bit mask of the rooms in use
    finds the smallest sufficient one, so an item costs the same however many
    bins are open.
    """
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, opened
            opened += 1
        bins[item] = at
        if room > size:
            by_room[room - size].append(at)
            rooms |= 1 << room - size
    return bins


def _pack(capacity: int):
    def pack(batches):
        batches = list(batches)
        if not sum(batch.num_rows for batch in batches):
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        sizes = table.column("size").to_numpy()
        bins = best_fit(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        members = table.column("members").take(pa.array(order)).combine_chunks()
        ends = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
        starts = np.concatenate([[0], np.cumsum(np.bincount(bins))])
        merged = pa.ListArray.from_arrays(pa.array(ends[starts].astype(np.int32)), members.flatten())
        filled = pa.array(np.bincount(bins, weights=sizes).astype(np.int64))
        for batch in pa.table({"size": filled, "members": merged}).to_batches(max_chunksize=5_000):
            yield batch
    return pack


def pack(piece_rows: DataFrame, capacity: int = CAPACITY, task_items: int = TASK_ITEMS,
         spare: float = 0.005) -> DataFrame:
    """``piece_rows`` with sequence_id and offset: pieces packed gaplessly into sequences of ``capacity`` tokens.

    A sequence with at most ``spare`` of its room left is final. The others are
    packed again in fewer tasks. Once they fit one task of ``task_items``, or a
    round no longer saves one in a thousand, they are final as they are.
    """
    members = F.struct("doc_id", "piece", "start", "length", "ids_crc32")
    items = piece_rows.select(F.col("length").alias("size"), F.array(members).cast(f"array<{PIECE}>").alias("members"))
    items = items.checkpoint()
    count, done = items.count(), []
    while count:
        tasks = math.ceil(count / task_items)
        packed = items.repartition(tasks).mapInArrow(_pack(capacity), items.schema).checkpoint()
        full = F.col("size") >= math.ceil(capacity * (1 - spare))
        left = packed.where(~full)
        before, count = count, left.count()
        if tasks == 1 or count > 0.999 * before:
            done.append(packed)
            break
        done.append(packed.where(full))
        items = left
    sequences = done[0] if done else items
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    ends = F.aggregate("members", F.array(F.lit(0).cast("long")),
                       lambda ends, m: F.concat(ends, F.array(F.element_at(ends, -1) + m["length"])))
    return (sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members", ends.alias("ends"))
            .select("sequence_id", "ends", F.posexplode("members").alias("at", "member"))
            .select("member.*", "sequence_id", F.col("ends")[F.col("at")].alias("offset")))


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, with each piece's place and the checksum of its ids."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return pack(pieces(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary, end_id=2))
