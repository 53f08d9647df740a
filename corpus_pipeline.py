"""From raw documents to packed training sequences, one operator per stage.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet before the next stage reads it, so lost executors never cost more than
the current stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.llm import decontamination, line_chunks, packing, quality, similarity_join
from playstar.sources.work import saved


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with the length of the texts as they are now."""
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without repeated blocks of lines; a document that consists of them only goes."""
    left = line_chunks.remove_repeated_chunks(docs)
    return _counted(left.where("n_removed_lines = 0 or trim(both ' \n\t\r' from text) != ''")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies (five-word shingles, similarity 0.8)."""
    copies = similarity_join.similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages of the benchmark."""
    return _counted(decontamination.remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 1024 tokens."""
    vocabulary = packing.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(packing.pieces(docs, vocabulary, end_id=2))


STAGES = [
    ("quality", keep_good_documents),
    ("lines", remove_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmark", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
