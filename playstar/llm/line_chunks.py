"""Remove repeated blocks of lines, found by their pairs of neighbouring lines.

A block of two or more lines occurs again exactly if each of its pairs of
neighbouring lines does, so a hash rolled over every pair finds blocks of any
length, up to their edges, wherever they stand in a document. Pairs that occur
again are compared byte by byte. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.llm.columns import put_back, set_aside
from playstar.sources.work import saved


def _with(table: DataFrame, **columns) -> DataFrame:
    """``table`` with computed columns that later lambdas read as stored values.

    The optimiser would copy a plain column's expression into a lambda that uses
    it, and so split a text again for every chunk; it never does with a
    generator's output.
    """
    return table.select("*", F.inline(F.array(F.struct(*(value.alias(name) for name, value in columns.items())))))


def with_chunks(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``chunks``, structs of content and lines that give the text when joined by newlines.

    A chunk is one line, or all lines of white space in a row. Null texts have
    null chunks.
    """
    lines = _with(documents, lines=F.split(text, "\n", -1))
    last = F.size("lines")

    def has_words(i):
        return F.trim(F.get("lines", i), F.lit(" \n\t\r")) != ""

    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | has_words(i - 1) | has_words(i))
    ends = _with(lines, ends=F.when(F.col("lines").isNotNull(), ends))

    def chunk(end, i):
        start = F.coalesce(F.get("ends", i - 1), F.lit(0))
        return F.struct(F.array_join(F.slice("lines", start + 1, end - start), "\n").alias("content"),
                        (end - start).alias("lines"))

    return _with(ends, chunks=F.transform("ends", chunk)).drop("lines", "ends")


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_removed_lines`` and texts without blocks of two or more lines that occurred before.

    The first occurrence is the one with the smallest doc_id and, within a
    document, the earliest; a copy does not overlap it. Single lines and white
    space between other lines always stay. Null texts stay null. Rows with one
    doc_id are told apart by their texts; rows equal in both are treated alike.
    Other columns stay as they are, whatever their names.
    """
    used = ("doc_id", "text")
    changed = _without_repeats(set_aside(documents, *used))
    return put_back(changed, documents.columns, used, "n_removed_lines")


def _without_repeats(documents: DataFrame) -> DataFrame:
    keyed = documents.withColumns({"_id": F.coalesce(F.col("doc_id"), F.lit(-1)), "_hash": F.xxhash64("text")})
    document = ["_id", "_hash"]
    texts = keyed.select(*document, "text")

    def content(i):
        return F.get("chunks", i)["content"]

    pairs = F.transform("chunks", lambda chunk, i: F.when(i < F.size("chunks") - 1, F.xxhash64(chunk["content"], content(i + 1))))
    places = saved(with_chunks(texts).select(*document, F.posexplode(pairs).alias("at", "hash")).where("hash is not null"))
    again = places.groupBy("hash").count().where("count > 1").select("hash")
    suspects = places.join(again, "hash").groupBy(*document).agg(F.collect_set("at").alias("suspects"))

    suspect = F.transform("suspects", lambda at: F.struct(
        at.alias("at"), F.concat_ws("\n", content(at), content(at + 1)).alias("content")))
    contents = saved(with_chunks(texts.join(suspects, document)).select(*document, F.inline(suspect))
                     .select(F.struct(*document, "at").alias("place"), "content"))
    first = contents.groupBy("content").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    overlaps = "place._id = first._id and place._hash = first._hash and place.at = first.at + 1"
    copies = (contents.join(first.where("first < last").select("content", "first"), "content")
              .where(f"place != first and not ({overlaps})")
              .groupBy("place._id", "place._hash").agg(F.collect_set("place.at").alias("copies")))

    changed = with_chunks(keyed.join(copies, document, "left").withColumn(
        "_changed", F.when(F.col("copies").isNotNull(), F.col("text"))), "_changed")
    removed = F.concat("copies", F.transform("copies", lambda at: at + 1))
    changed = _with(changed, kept=F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("chunks") - 1), removed), lambda i: F.get("chunks", i)))

    def lines(chunks):
        return F.aggregate(chunks, F.lit(0), lambda total, chunk: total + chunk["lines"])

    text = F.array_join(F.transform("kept", lambda chunk: chunk["content"]), "\n")
    return changed.withColumns({"text": F.coalesce(text, "text"),
                                "n_removed_lines": F.coalesce(lines("chunks") - lines("kept"), F.lit(0))}).select(
        *documents.columns, "n_removed_lines")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without blocks of lines that an earlier document, or an earlier place, has."""
    return remove_repeated_chunks(spark.read.parquet(f"{folder}/documents.parquet"))
