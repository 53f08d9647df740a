"""Shards, reordered texts and conversation tries against plain versions. All texts and chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from playstar.llm import conversation_trie, middles, sharding

TEXTS = [None, "", "\n", "one line", "a\nb\n\nc", "\n\n\n", "Ä€😀\n" * 40, "x" * 300 + "\nend", "holds <S> itself\nand more",
         *(f"text {i}\n" * (i % 7 + 1) for i in range(40)), *["copied\ntext\n"] * 60, "long " * 2000]


@pytest.fixture(scope="module")
def documents(spark):
    # Columns with the names of internal ones must not matter.
    rows = [(i, text, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], rows[5]], "doc_id long, text string, key string, frames string").repartition(3).cache()


def smallest_capacity(sizes: list[int], shards: int) -> int:
    def needed(capacity):
        used, filled = 1, 0
        for size in sizes:
            if filled + size > capacity:
                used, filled = used + 1, 0
            filled += size
        return used
    capacity = max(sizes)
    while needed(capacity) > shards:
        capacity += 1
    return capacity


@pytest.mark.parametrize("shards, block_rows, first_ranges", [(1, 1 << 17, 1 << 16), (5, 1 << 17, 1 << 16), (5, 4, 2), (300, 7, 8)])
def test_shards_are_as_even_as_whole_groups_allow(documents, monkeypatch, shards, block_rows, first_ranges):
    monkeypatch.setattr(sharding, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(sharding, "FIRST_RANGES", first_ranges)
    monkeypatch.setattr(sharding, "FINER", 4)
    rows = sharding.shard_documents(documents, shards).collect()
    assert Counter(row.doc_id for row in rows) == Counter(range(len(TEXTS))) + Counter({5: 2})
    sizes, slots, places, groups = Counter(), defaultdict(list), defaultdict(set), Counter()
    for row in rows:
        text = (TEXTS[row.doc_id] or "").encode()
        assert row["size"] == len(text) + 8
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
        places[text].add(row.shard)
        groups[hashlib.md5(text).hexdigest()] += row["size"]
    assert all(len(found) == 1 for found in places.values())
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert set(sizes) <= set(range(shards))
    assert max(sizes.values()) == smallest_capacity([size for _, size in sorted(groups.items())], shards)


def test_no_documents_give_no_shards(documents):
    assert sharding.shard_documents(documents.limit(0), 3).count() == 0


@pytest.mark.parametrize("frame_bytes", [1, 7, 1 << 16])
def test_texts_are_cut_at_lines_and_restored(documents, monkeypatch, frame_bytes):
    monkeypatch.setattr(middles, "FRAME_BYTES", max(frame_bytes, 4))
    frames = middles.store_frames(documents)
    forms = Counter()
    for row in middles.fill_in_middle(frames, rate=0.8, suffix_first=0.4, seed=3).collect():
        text = TEXTS[row.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"3:{row.doc_id}".encode()).hexdigest()
        cut, other, change, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        first, second = sorted((cut % (len(lines) + 1), other % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
        if not text or "<S>" in text or change % 100 >= 80:
            form, expected, counts = "plain", text, (None, None)
        elif order % 100 < 40:
            form, expected, counts = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", (len(prefix), len(middle))
        else:
            form, expected, counts = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", (len(prefix), len(middle))
        assert (row.lines, row.form, row.prefix_chars, row.middle_chars) == (len(lines), form, *counts)
        assert b"".join(middles.read_frames(row.output)).decode() == expected
        assert b"".join(middles.restored(row.output, row.form)).decode() == text
        forms[form] += 1
    assert set(forms) == {"plain", "spm", "psm"} and sum(forms.values()) == len(TEXTS) + 2
    assert middles.fill_in_middle(frames.limit(0)).count() == 0


def chat_rows() -> list[tuple]:
    """Conversations with common openings, one with 300 copies, a long one, and turns that are null or share a number."""
    rng = random.Random(11)
    rows = [(conv, turn, "user" if turn % 2 else "assistant", rng.choice(["yes", "no", "go  on", "", None]))
            for conv in range(150) for turn in range(rng.randrange(1, 6))]
    rows += [(1000 + copy, turn, "user", f"the same {turn}") for copy in range(300) for turn in range(3)]
    rows += [(5000, turn, "user", "again") for turn in range(400)]
    return rows + [(6000, None, None, "first"), (6000, 1, "user", "b"), (6000, 1, "user", "a"), (6000, 1, "user", "a"), (70000, None, None, None)]


def plain_trie(rows: list[tuple]) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(turn[2:] for turn in sorted(found)) for conv, found in turns.items()}
    members = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children, leaves, savings = Counter(path[:-1] for path in members if path), Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not children[path]
        if path:
            savings[path] += (len(members[path]) - 1) * len(path[-1][1].split())
            leaves[path[:-1]] += leaves[path]
            savings[path[:-1]] += savings[path]
    return sorted((found[0], len(path), members[path[:-1]][0] if path else -1, len(found), children[path], leaves[path], savings[path],
                   hashlib.sha256(",".join(str(conv) for conv in found if paths[conv] == path).encode()).hexdigest())
                  for path, found in members.items())


@pytest.mark.parametrize("shard_turns, merged_shards", [(100_000, 256), (100, 2)])
def test_trie_equals_a_plain_one(spark, monkeypatch, shard_turns, merged_shards):
    monkeypatch.setattr(conversation_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(conversation_trie, "MERGED_SHARDS", merged_shards)
    rows = chat_rows()
    chats = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, words string")
    found = conversation_trie.prefix_trie(conversation_trie.conversation_turns(chats)).collect()
    assert sorted(tuple(-1 if value is None else value for value in row) for row in found) == plain_trie(rows)


def test_no_conversations_give_no_trie(spark):
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.prefix_trie(conversation_trie.conversation_turns(chats)).count() == 0
