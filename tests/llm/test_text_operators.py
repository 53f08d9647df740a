"""Text operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import itertools
import random
import re
import tracemalloc
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playstar.llm import decontamination, line_chunks, packing, repeats, similarity_join, substrings

WORDS = [f"w{i}" for i in range(300)]
SCHEMA = "doc_id long, text string, runs string"


def words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Near copies, exact copies, a shared passage, periodic and empty texts; all made up."""
    rng = random.Random(5)
    rows: list[str | None] = [None, "", " \n ", "one two", "One  TWO", "a" * 201, "ab" * 150, "Ä" * 130]
    passage = [rng.choice(WORDS) for _ in range(60)]
    for _ in range(6):
        base = [rng.choice(WORDS) for _ in range(rng.choice([20, 70, 120]))]
        for _ in range(rng.choice([3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append(" ".join(copy))
    rows += [" ".join([rng.choice(WORDS) for _ in range(30)] + passage) for _ in range(10)]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    # A column with the name of an internal one must not matter.
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA).repartition(3).cache()


def test_strings_found_elsewhere_are_removed(documents, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    for limit in (20_000, 1):
        got = {r.doc_id: r for r in repeats.remove_repeated_strings(documents, group_stretches=limit).collect()}
        assert len(got) == len(data)
        for i, b in data.items():
            gone = bytearray(len(b))
            for k in range(len(b) - 199):
                if seen[b[k:k + 200]] > 1:
                    gone[k:k + 200] = b"\1" * 200
            assert bytes(got[i].kept) == bytes(x for x, g in zip(b, gone) if not g)
            assert (got[i].n_removed, got[i].n_spans) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))


def test_unique_text_between_repeated_strings_stays(spark):
    # A made-up thread with a fixed line between its posts, and a copy in which one post was edited.
    rng = random.Random(4)
    fixed = "-- posted from the members' area, please read the rules before you answer to anyone here --"
    posts = [" ".join(rng.choice(WORDS) for _ in range(8)) for _ in range(60)]
    edited = [*posts[:30], "EDITED" + posts[30][6:], *posts[31:]]
    data = {i: f"\n{fixed}\n".join(x).encode() for i, x in enumerate((posts, edited))}
    seen = Counter(b[k:k + 200] for b in data.values() for k in range(len(b) - 199))
    table = spark.createDataFrame([(i, b.decode(), "x") for i, b in data.items()], SCHEMA)
    for limit in (20_000, 1):
        for r in repeats.remove_repeated_strings(table, group_stretches=limit).collect():
            b = data[r.doc_id]
            gone = {k + j for k in range(len(b) - 199) if seen[b[k:k + 200]] > 1 for j in range(200)}
            assert bytes(r.kept) == bytes(x for k, x in enumerate(b) if k not in gone)
            assert (r.n_removed, r.n_spans) == (len(gone), 2)


def test_a_line_in_many_copied_texts_takes_little_memory(spark):
    # Made-up texts around one fixed line, each there twice: as many strings to look for as places to look in.
    rng = random.Random(5)
    line = "".join(rng.choice("ijklmnop ") for _ in range(150))
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(120)) for _ in range(1000)]
    table = spark.createDataFrame([(i, t + line + t) for i, t in enumerate(texts * 2)], "doc_id long, text string")
    found = repeats.remove_repeated_strings(table, group_stretches=1000)
    assert found.agg(F.count("*"), F.sum("n_removed"), F.sum("n_spans")).first() == (2000, 2000 * 390, 2000)


def test_passages_of_earlier_documents_are_removed(documents, texts):
    first: dict[tuple, int] = {}
    split = {i: words(t) for i, t in texts.items()}
    for i, w in split.items():
        for k in range(len(w) - 49):
            first.setdefault(tuple(w[k:k + 50]), i)
    for row in substrings.remove_repeated_passages(documents).collect():
        w, gone = split[row.doc_id], set()
        for k in range(len(w) - 49):
            if first[tuple(w[k:k + 50])] < row.doc_id:
                gone.update(range(k, k + 50))
        assert bytes(row.kept).decode() == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (row.n_words, row.n_removed) == (len(w), len(gone))


def test_similar_documents_share_a_component(documents, texts):
    sets = {}
    for i, t in texts.items():
        w = words((t or "").lower())
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(len(w) - 4, 0) + 1)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 20 * len(sets[a] & sets[b]) >= 17 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {(r.doc_id, r.n_shingles, r.component_id)
           for r in similarity_join.similar_documents(documents, 4, 17, 20).collect()}
    assert got == {(i, len(s), find(i)) for i, s in sets.items()}


def test_repeated_line_blocks_keep_their_first_place(spark):
    rng = random.Random(3)
    block = "\n".join(f"shared line {i}" for i in range(40))
    rows = [(i, "\n".join([f"own {i} {rng.random()}", block, f"end {i}"]), "x") for i in range(5)] + [(9, None, "x"), (10, "", "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(table).collect()}
    assert got[0].text == rows[0][1] and got[9].text is None and got[10].text == ""
    for i in range(1, 5):
        assert got[i].n_removed_lines > 0 and f"own {i} " in got[i].text and got[i].text.endswith(f"end {i}")
        assert len(got[i].text.split("\n")) + got[i].n_removed_lines == 42
    chunks = line_chunks.with_chunks(table).where("text is not null")
    assert chunks.where(F.array_join(F.transform("chunks", lambda c: c["content"]), "\n") != F.col("text")).isEmpty()


def test_repeated_lines_go_to_the_edges_of_their_blocks(spark):
    # Made-up lines: a shared block of three, whole copies, blank lines, a text that repeats itself, and random texts.
    rng = random.Random(8)
    rows = {0: "a\nx1\nx2\nx3\nb", 1: "c\nx1\nx2\nx3\nd", 2: "a\nx1\nx2\nx3\nb", 3: "x2", 4: "p\n\n \n\nq", 5: "p\n\n \n\nq",
            6: "r\nr\nr\nr\nr", 7: "s\nr\nr\nr"}
    expected = {0: (rows[0], 0), 1: ("c\nd", 3), 2: ("", 5), 3: ("x2", 0), 4: (rows[4], 0), 5: ("", 5), 6: ("r\nr", 3), 7: ("s", 3)}
    seen = {}
    for i in range(10, 80):
        lines = [f"line {rng.randrange(40)}" for _ in range(rng.randrange(1, 12))]
        gone = set()
        for k, pair in enumerate(itertools.pairwise(lines)):
            if seen.setdefault(pair, (i, k)) not in ((i, k), (i, k - 1)):
                gone |= {k, k + 1}
        rows[i] = "\n".join(lines)
        expected[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    table = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], SCHEMA).repartition(3)
    got = {r.doc_id: (r.text, r.n_removed_lines) for r in line_chunks.remove_repeated_chunks(table).collect()}
    assert got == expected


def test_exact_copies_leave_nothing_in_the_corpus(spark):
    rng = random.Random(6)
    originals = ["\n".join(" ".join(rng.choice(WORDS) for _ in range(12)) for _ in range(n)) for n in range(1, 11)]
    table = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(originals * 3)], "doc_id long, text string, n_chars long")
    left = table
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.keep_one_of_near_copies):
        left = stage(spark, left, "")
    assert {r.doc_id: r.text for r in left.collect()} == dict(enumerate(originals))


def test_benchmark_passages_are_found_and_cut(spark, documents):
    passage = [f"T{i}" for i in range(12)]
    table = spark.createDataFrame([(1, "Start " + ", ".join(passage) + " end", "x"), (2, "t1 t2 t3", "x"), (3, None, "x"),
                                   (4, "say Short item! twice short-item", "x")], SCHEMA)
    benchmark = spark.createDataFrame([("a", " ".join(passage)), ("b", "short item"), ("c", None), (None, "...")],
                                      "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_passages(table, benchmark).withColumn(
        "hit", decontamination.hit_words(F.col("hit_spans"))).collect()}
    assert [(got[i].n_words, got[i].hit, got[i].hit_items) for i in (1, 2, 3, 4)] == [
        (14, 12, ["a"]), (3, 0, []), (0, 0, []), (6, 4, ["b"])]
    cut = {r.doc_id: r.text for r in decontamination.remove_passages(table, benchmark).collect()}
    assert cut == {1: "Start  end", 2: "t1 t2 t3", 3: None, 4: "say ! twice "}
    empty = decontamination.remove_passages(table, benchmark.limit(0))
    assert {r.doc_id: r.text for r in empty.collect()} == {r.doc_id: r.text for r in table.collect()}


def test_packed_pieces_hold_the_tokenizers_ids(spark):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(1)
    rows = {0: None, 1: "", 2: "a\t\n\nW  x   ", 3: "<|endoftext|> a<|endoftext|>b", 4: "it's don't 12 é\r\n\r\n",
            5: " ".join(rng.choice(WORDS) for _ in range(3000))} | {
        i: " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 300))) for i in range(6, 60)}
    table = spark.createDataFrame([(i, t, "x") for i, t in rows.items()], SCHEMA)
    got = packing.pack(packing.pieces(table, packing.read_vocabulary(path), end_id=2)).toPandas()
    whole = Tokenizer.from_file(path)
    for i, parts in got.sort_values("piece").groupby("doc_id"):
        ids = np.array([*whole.encode(rows[i] or "", add_special_tokens=False).ids, 2], "<u4")
        assert parts["length"].sum() == len(ids)
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in parts.itertuples())
    assert set(got["doc_id"]) == set(rows)
    placed = got.sort_values(["sequence_id", "offset"]).groupby("sequence_id")["length"]
    assert placed.sum().max() <= 1024
    assert len(placed) <= packing.best_fit(got["length"].to_numpy(), 1024).max() + 1


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (repeats.remove_repeated_strings(empty), substrings.remove_repeated_passages(empty),
                   similarity_join.similar_documents(empty), line_chunks.remove_repeated_chunks(empty),
                   packing.pack(spark.createDataFrame([], "doc_id long, piece int, start long, length long, ids_crc32 long"))):
        assert result.count() == 0


def test_the_search_for_passages_needs_little_memory():
    rng = random.Random(1)
    texts = pa.record_batch({"text": pa.array([" ".join(rng.choice(WORDS) for _ in range(500)) for _ in range(1500)])})
    phrases = decontamination.phrase_table([("a", " ".join(WORDS[:40]))], 10)
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in decontamination._search(SimpleNamespace(value=phrases))([texts])) == 1500
        assert tracemalloc.get_traced_memory()[1] < 60e6
    finally:
        tracemalloc.stop()
