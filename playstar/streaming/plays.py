"""Streaming views of plays as feed pages land.

Each job reads the landing folder as a stream of pages, keeps its progress and
state in a checkpoint folder (so a restart resumes where it stopped), and
writes its result through a sink that tolerates a replayed micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from playstar.functions import hour_of, parse_played_at, play_key
from playstar.operators.unnest import valid_items
from playstar.schemas import PLAY_FIELDS
from playstar.sources.feed import stream_feed_pages
from playstar.streaming.sinks import read_upserted, upsert


def stream_plays(pages: DataFrame) -> DataFrame:
    """Valid items of a page stream with their play key and landing facts."""
    items = valid_items(pages, keep=("page_id", "fetched_at"))
    return items.select(play_key(F.col("track.id"), F.col("played_at")).alias("play_id"),
                        F.col("track.id").alias("track_id"), "played_at", "fetched_at", "page_id")


def _start(result: DataFrame, key: list[str], checkpoint: str, sink: str,
           available_now: bool) -> StreamingQuery:
    writer = (result.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: upsert(batch, batch_id, sink, key)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def dedupe_plays_stream(pages: DataFrame) -> DataFrame:
    """One row per play_id: first landing (smallest fetched_at, then page_id).

    A streaming aggregation: whichever page arrives first, the state keeps the
    minimum, so the final table does not depend on arrival order.
    """
    plays = stream_plays(pages)
    first = F.min(F.struct("fetched_at", "page_id", "track_id", "played_at"))
    return (plays.groupBy("play_id").agg(first.alias("f"))
            .select("play_id", F.col("f.track_id").alias("track_id"), F.col("f.played_at").alias("played_at"),
                    F.col("f.fetched_at").alias("first_fetched_at"), F.col("f.page_id").alias("first_page_id")))


def run_dedupe_plays(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                     available_now: bool = True) -> StreamingQuery:
    return _start(dedupe_plays_stream(stream_feed_pages(spark, landing, item_fields=PLAY_FIELDS)), ["play_id"], checkpoint, sink, available_now)


def plays_per_hour_stream(pages: DataFrame) -> DataFrame:
    """Distinct plays per hour of played_at; late pages update their old hours.

    No watermark: a page landing days late still counts, so the dedupe state
    keeps every play key it has seen.
    """
    plays = (stream_plays(pages).withColumn("played_at", parse_played_at("played_at"))
             .where(F.col("played_at").isNotNull())
             .dropDuplicates(["play_id"]))
    return (plays.groupBy(hour_of("played_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("plays")))


def run_plays_per_hour(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                       available_now: bool = True) -> StreamingQuery:
    return _start(plays_per_hour_stream(stream_feed_pages(spark, landing, item_fields=PLAY_FIELDS)), ["window_start"],
                  checkpoint, sink, available_now)


def first_seen_tracks_stream(pages: DataFrame) -> DataFrame:
    """Per track: first play time and distinct plays, kept across restarts."""
    plays = (stream_plays(pages).withColumn("played_at", parse_played_at("played_at"))
             .where(F.col("played_at").isNotNull() & F.col("track_id").isNotNull())
             .dropDuplicates(["play_id"]))
    return plays.groupBy("track_id").agg(F.min("played_at").alias("first_played_at"),
                                         F.count(F.lit(1)).alias("plays"))


def run_first_seen_tracks(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                          available_now: bool = True) -> StreamingQuery:
    return _start(first_seen_tracks_stream(stream_feed_pages(spark, landing, item_fields=PLAY_FIELDS)), ["track_id"],
                  checkpoint, sink, available_now)


def hourly_plays_with_watermark_stream(pages: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Hourly distinct plays finalised once the watermark passes the hour.

    Event time is the play time. Plays older than the watermark (the latest
    play time seen minus ``lateness``) are dropped, and each hour is emitted
    once, in append mode, when it can no longer change. A play timed after its
    page was fetched has a wrong clock: it is left out, as it would close hours
    that are still filling. The watermark needs a
    zoned timestamp, so the wall-clock time is read in the session zone and
    turned back into wall-clock time on output.
    """
    plays = (stream_plays(pages)
             .withColumn("event_time", parse_played_at("played_at").cast("timestamp"))
             .where(F.col("event_time") <= F.col("fetched_at").cast("timestamp"))
             .withWatermark("event_time", lateness)
             .dropDuplicatesWithinWatermark(["play_id"]))
    counts = plays.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("plays"))
    return counts.select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        "plays")


def run_hourly_plays_with_watermark(spark: SparkSession, landing: str, checkpoint: str, sink: str,
                                    lateness: str = "3 days", available_now: bool = True) -> StreamingQuery:
    result = hourly_plays_with_watermark_stream(stream_feed_pages(spark, landing, item_fields=PLAY_FIELDS), lateness)
    writer = (result.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_result(spark: SparkSession, sink: str, key: str) -> DataFrame:
    """The table that a job keeps up to date, one row per ``key`` (play_id, window_start or track_id)."""
    return read_upserted(spark, sink, [key])
