"""Remove word passages that an earlier document already has, by doubling the compared length.

Runs of half the passage length are compared first, and of those only each
passage's mark, the run with the least hash. Where a mark occurs in more than
one document, and only there, it is extended to twice its length: the full
passages that it marks are compared.
Words under a passage that a document with a smaller id also has are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.llm.text import (RunHasher, as_long, covered, marks, owners, rows_with, spaces, text_blocks,
                               word_bounds)
from playstar.sources.work import saved

PASSAGE_WORDS = 50


def _half_runs(passage: int):
    def choose(batches):
        hasher = RunHasher()
        for ids, data, offsets in text_blocks(batches, "doc_id"):
            starts, ends, bounds = word_bounds(data, offsets, spaces())
            first, _, runs = marks(hasher, hasher.words(data, starts, ends), bounds, passage // 2, passage)
            doc = np.searchsorted(bounds, first, side="right") - 1
            fresh = np.unique(np.stack([doc.astype(np.uint64), runs], axis=1), axis=0)
            yield pa.record_batch([as_long(fresh[:, 1].copy()), ids.take(pa.array(fresh[:, 0].astype(np.int64)))],
                                  ["run", "doc_id"])
    return choose


def _per_document(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every entry of a column of hash lists; null lists are empty."""
    lists = lists.fill_null([]) if lists.null_count else lists
    return owners(lists.offsets.to_numpy()), lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)


def _listed(document: np.ndarray, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """True where a document's hash is in the same document's list."""
    owner, listed = _per_document(lists)
    salt = np.uint64(0x9E3779B97F4A7C15)
    return np.isin(hashes + document.astype(np.uint64) * salt, listed + owner.astype(np.uint64) * salt)


def _passages(passage: int):
    """Passages of a document whose half-length mark occurs in several documents."""
    def extend(batches):
        hasher = RunHasher()
        for ids, lists, data, offsets in text_blocks(rows_with(batches, "runs"), "doc_id", "runs"):
            starts, ends, bounds = word_bounds(data, offsets, spaces())
            words = hasher.words(data, starts, ends)
            first, last, runs = marks(hasher, words, bounds, passage // 2, passage)
            alive = _listed(np.searchsorted(bounds, first, side="right") - 1, runs, lists)
            windows = hasher.windows(words, passage)
            place = np.flatnonzero(covered(first[alive], last[alive] + 1, len(windows)))
            doc = np.searchsorted(bounds, place, side="right") - 1
            fresh = np.unique(np.stack([doc.astype(np.uint64), windows[place]], axis=1), axis=0)
            yield pa.record_batch([as_long(fresh[:, 1].copy()), ids.take(pa.array(fresh[:, 0].astype(np.int64)))],
                                  ["run", "doc_id"])
    return extend


def _removal(passage: int):
    def remove(batches):
        hasher = RunHasher()
        for ids, lists, data, offsets in text_blocks(batches, "doc_id", "runs"):
            starts, ends, bounds = word_bounds(data, offsets, spaces())
            gone = np.zeros(len(starts), bool)
            if len(lists.flatten()):
                windows = hasher.windows(hasher.words(data, starts, ends), passage)
                place = np.arange(len(windows))
                doc = np.searchsorted(bounds, place, side="right") - 1
                place = place[_listed(doc, windows, lists) & (place + passage <= bounds[doc + 1])]
                gone = covered(place, place + passage, len(starts))
            removed, texts = np.concatenate([[0], np.cumsum(gone)])[bounds], []
            raw = data.tobytes()
            for a, b in zip(bounds[:-1], bounds[1:]):
                kept = np.flatnonzero(~gone[a:b]) + a
                texts.append(b" ".join([raw[s:e] for s, e in zip(starts[kept].tolist(), ends[kept].tolist())]))
            yield pa.record_batch([ids, pa.array(np.diff(bounds)), pa.array(np.diff(removed)),
                                   pa.array(texts, pa.large_binary()).cast(pa.binary())],
                                  ["doc_id", "n_words", "n_removed", "kept"])
    return remove


def remove_repeated_passages(documents: DataFrame, passage: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document; kept words are joined by one blank.

    Words are separated by ASCII white space and compared as they are. Passages
    are judged on the texts as given, so removal never depends on an order of
    work. Null texts have no words. Rows with one doc_id count as one document's
    copies: they never remove each other's words.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = saved(documents.mapInArrow(_half_runs(passage), "run long, doc_id long"))
    shared = (runs.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("run"))
    repeated = runs.join(shared, "run").groupBy("doc_id").agg(F.collect_set("run").alias("runs"))
    passages = documents.join(repeated, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _passages(passage), "run long, doc_id long")
    first = (passages.groupBy("run").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
             .where("first < last").select("run", "first"))
    later = (passages.join(first, "run").where("doc_id > first")
             .groupBy("doc_id").agg(F.collect_set("run").alias("runs")))
    return (documents.join(later, "doc_id", "left").select("doc_id", "text", "runs")
            .mapInArrow(_removal(passage), "doc_id long, n_words long, n_removed long, kept binary"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many an earlier document already has in passages of 50, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
