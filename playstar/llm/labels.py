"""Which labelled documents a classifier may learn from, and which are held out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def held_out(doc_id) -> F.Column:
    """True for the third of all documents, by a checksum of the id, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def learning_sample(documents: DataFrame, labels: DataFrame, label: str, size: int, most_bytes: int | None = None) -> DataFrame:
    """(text, label) of at most ``size`` labelled documents that are not held out, drawn by a hash of the id.

    The sample's ids are few by construction, so they are broadcast and the
    texts of all other documents stay where they are. With ``most_bytes``, only the
    first documents stay whose texts have no more bytes together.
    """
    drawn = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
             .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    if most_bytes is not None:
        sizes = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")).join(F.broadcast(drawn), "doc_id")
        order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")  # over the drawn ids only
        drawn = sizes.withColumn("total", F.sum("bytes").over(order)).where(F.col("total") <= most_bytes).select("doc_id", "label").distinct()
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
