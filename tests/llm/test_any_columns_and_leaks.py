"""Columns with awkward names, benchmark leaks against a plain search, and toxicity on held-out texts. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playstar.llm import decontamination, line_chunks, toxicity
from playstar.llm.labels import held_out

NAMES = ["lines", "chunks", "copies", "kept", "_id", "_hash", "n_words", "hit_items", "hit_spans", "suspects", "_", "n_removed_lines"]


@pytest.mark.parametrize("kind", ["int", "bigint", "string"])
def test_other_columns_keep_their_names_and_values(spark, kind):
    block = "first shared line\nsecond shared line\nthird shared line"
    rows = [(i, f"own {i}\n{block}\nend {i}", 5) for i in range(4)] + [(9, None, 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, x int").select(
        "doc_id", "text", F.col("x").alias("n_chars"), *(F.col("x").cast(kind).alias(name) for name in NAMES))
    benchmark = spark.createDataFrame([("b", "second shared line")], "item_id string, text string")
    without_lines = line_chunks.remove_repeated_chunks(documents.drop("n_removed_lines"))
    assert {r.doc_id: r.n_removed_lines for r in without_lines.collect()} == {0: 0, 1: 3, 2: 3, 3: 3, 9: 0}
    cut = decontamination.remove_passages(documents, benchmark)
    assert cut.columns == documents.columns and cut.where("text like '%second shared%'").count() == 0
    for row in [*without_lines.collect(), *cut.collect()]:
        assert {str(row[name]) for name in NAMES if name != "n_removed_lines"} == {"5"}
    staged = corpus_pipeline.remove_repeated_lines(spark, documents, "")
    assert staged.columns == documents.columns and staged.count() == 5


def test_leaks_equal_those_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "PART_BYTES", 200)
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 300)
    rng = random.Random(3)
    items = [[rng.choice("abcd") for _ in range(rng.choice([0, 2, 5, 9]))] for _ in range(30)]
    texts = [[rng.choice("abcdEF") for _ in range(rng.choice([0, 1, 12, 60]))] for _ in range(60)]
    documents = spark.createDataFrame([(i, " - ".join(t) if t else None) for i, t in enumerate(texts)], "doc_id long, text string").repartition(2)
    benchmark = spark.createDataFrame([(f"i{i}", ",".join(t)) for i, t in enumerate([*items, items[3]])], "item_id string, text string")
    found = decontamination.find_passages(documents, benchmark, length=4).withColumn("hit", decontamination.hit_words(F.col("hit_spans")))
    for row in found.collect():
        words, hit, names = [w.lower() for w in texts[row.doc_id]], set(), set()
        for i, item in enumerate([*items, items[3]]):
            for window in [item[s:s + 4] for s in range(max(len(item) - 3, 1))] if item else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(f"i{i}")
        assert (row.n_words, row.hit, sorted(row.hit_items)) == (len(words), len(hit), sorted(names))


def test_toxicity_of_texts_that_were_not_learned_from(spark):
    rng = random.Random(8)
    plain = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(1500):
        toxic = rng.random() < 0.3
        words = [rng.choice(plain) for _ in range(30)] + [rng.choice(["muslim", "christian"])] * (rng.random() < 0.3)
        rows.append((i, " ".join(words + rng.sample(["slur1", "slur2", "slur3"], 2) * toxic), int(toxic)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(documents.select("doc_id", "text"), documents.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(documents, model).where(held_out("doc_id")).toPandas()
    flagged = scored["toxicity_score"] >= 0.7
    assert len(scored) > 400 and re.fullmatch("int.*", str(scored["toxic"].dtype))
    assert flagged[scored["toxic"] == 1].mean() > 0.95 and flagged[scored["toxic"] == 0].mean() < 0.01
    small = toxicity.learning_sample(documents.select("doc_id", "text"), documents.select("doc_id", "toxic"), "toxic", 1000, 5000)
    assert 0 < small.agg(F.sum(F.octet_length("text"))).first()[0] <= 5000
