"""Listener plays, their order, and sessions, computed without a per-listener hot spot.

A listener may hold a large share of all plays, so nothing here puts all of
one listener's plays into one window partition. Plays are ordered inside
(listener, day) partitions; the link from a day's first play to the previous
play (on an earlier day) goes through a per-(listener, day) summary, whose
per-listener window holds one row per active day, not one per play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from playstar.functions import parse_played_at, play_key
from playstar.operators.unnest import valid_items

SESSION_GAP = "INTERVAL 30 MINUTES"


def listener_plays(pages: DataFrame) -> DataFrame:
    """Distinct (listener_id, play_id) plays with a parsable time.

    Columns: listener_id, play_id, track_id, played_at. Overlapping pages that
    carry the same item count once.
    """
    items = valid_items(pages, keep=("listener_id",))
    plays = (items.select("listener_id",
                          play_key(F.col("track.id"), F.col("played_at")).alias("play_id"),
                          F.col("track.id").alias("track_id"),
                          parse_played_at("played_at").alias("played_at"))
             .where(F.col("played_at").isNotNull()))
    return (plays.groupBy("listener_id", "play_id")
            .agg(F.min("track_id").alias("track_id"), F.min("played_at").alias("played_at")))


def with_previous_play(plays: DataFrame) -> DataFrame:
    """Add ``prev_played_at`` and ``prev_track_id``: the listener's previous play.

    Order is played_at, then play_id. Also adds ``play_day`` and ``pos`` (the
    1-based position within the listener's day).
    """
    day = plays.withColumn("play_day", F.to_date("played_at"))
    in_day = Window.partitionBy("listener_id", "play_day").orderBy("played_at", "play_id")
    day = (day.withColumn("pos", F.row_number().over(in_day))
           .withColumn("_lag_at", F.lag("played_at").over(in_day))
           .withColumn("_lag_track", F.lag("track_id").over(in_day)))
    last_of_day = (day.groupBy("listener_id", "play_day")
                   .agg(F.max_by(F.struct("played_at", "track_id"), F.struct("played_at", "play_id"))
                        .alias("last")))
    by_day = Window.partitionBy("listener_id").orderBy("play_day")
    previous_day = last_of_day.select("listener_id", "play_day",
                                      F.lag("last").over(by_day).alias("_prev_day_last"))
    joined = day.join(previous_day, ["listener_id", "play_day"])
    first = F.col("pos") == 1
    return (joined
            .withColumn("prev_played_at",
                        F.when(first, F.col("_prev_day_last.played_at")).otherwise(F.col("_lag_at")))
            .withColumn("prev_track_id",
                        F.when(first, F.col("_prev_day_last.track_id")).otherwise(F.col("_lag_track")))
            .drop("_lag_at", "_lag_track", "_prev_day_last"))


def sessionize(plays: DataFrame) -> DataFrame:
    """Add ``session_index``: sessions split by more than 30 minutes of silence.

    The index is the number of session starts up to and including the play:
    session starts before the play's day (a per-listener running sum over day
    summaries) plus the running count inside the day.
    """
    # The linked plays feed both the in-day running count and the per-day
    # totals; materialise them once instead of recomputing two windows.
    linked = with_previous_play(plays).checkpoint(eager=True)
    starts = (F.col("prev_played_at").isNull()
              | (F.col("played_at") > F.col("prev_played_at") + F.expr(SESSION_GAP)))
    linked = linked.withColumn("new_session", starts.cast("int"))
    in_day = (Window.partitionBy("listener_id", "play_day").orderBy("played_at", "play_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    linked = linked.withColumn("_in_day", F.sum("new_session").over(in_day))
    per_day = linked.groupBy("listener_id", "play_day").agg(F.sum("new_session").alias("_starts"))
    earlier_days = (Window.partitionBy("listener_id").orderBy("play_day")
                    .rowsBetween(Window.unboundedPreceding, -1))
    per_day = per_day.select("listener_id", "play_day",
                             F.coalesce(F.sum("_starts").over(earlier_days), F.lit(0)).alias("_before"))
    return (linked.join(per_day, ["listener_id", "play_day"])
            .withColumn("session_index", (F.col("_before") + F.col("_in_day")).cast("int"))
            .drop("_before", "_in_day"))
