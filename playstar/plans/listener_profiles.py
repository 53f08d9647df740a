"""What each listener's months and weeks sounded like, and which tracks people leave early."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from playstar.functions import parse_played_at, play_key
from playstar.functions.nested import first_album_artist
from playstar.operators.features import latest_features
from playstar.operators.listening import listener_plays
from playstar.operators.ordering import numbered
from playstar.operators.unnest import valid_items
from playstar.plans.common import feed, tables
from playstar.plans.feed_reports import ITEMS_SQL, LATEST_FEATURES_SQL, PLAY_ID_SQL, VALID_SQL, parsed_time_sql
from playstar.plans.listening_reports import LISTENER_PLAYS_SQL
from playstar.schemas import PLAY_FIELDS
from playstar.sources.work import saved

SOUND = ["danceability", "energy", "speechiness", "acousticness", "instrumentalness", "liveness", "valence", "tempo"]

_TIMED_PLAYS_SQL = f"""{ITEMS_SQL},
timed AS (SELECT listener_id, {PLAY_ID_SQL} AS play_id, it.track.id AS track_id, it.track.duration_ms AS duration_ms,
                 it.track.album.artists[1].id AS artist_id, {parsed_time_sql('it.played_at')} AS played_at,
                 fetched_at, page_id, item_index FROM items WHERE {VALID_SQL})"""


def _timed_items(pages: DataFrame) -> DataFrame:
    """Items of plays with a parsable time, with the track's length and the album's first artist."""
    return valid_items(pages).select(
        "listener_id", "fetched_at", "page_id", "item_index",
        play_key(F.col("track.id"), F.col("played_at")).alias("play_id"), parse_played_at("played_at").alias("played_at"),
        F.col("track.id").alias("track_id"), F.col("track.duration_ms").alias("duration_ms"),
        first_album_artist()["id"].alias("artist_id")).where(F.col("played_at").isNotNull())


def _favourite(rows: DataFrame, value: str, name: str) -> DataFrame:
    """The value with the most plays in each listener's month, the smallest among equals."""
    counts = rows.where(F.col(value).isNotNull()).groupBy("listener_id", "month", value).agg(F.count("*").alias("n"))
    return counts.groupBy("listener_id", "month").agg(F.min(F.struct(-F.col("n"), value))[value].alias(name))


def compute_listener_monthly_recap(pages: DataFrame) -> DataFrame:
    """One row per listener and month with a play.

    Where items of one play differ, the one that landed first counts. All figures come
    from counts per track, artist and day, so a listener with most of all plays is
    summed up where the plays lie before anything moves.
    """
    values = ["played_at", "track_id", "duration_ms", "artist_id"]
    first = F.min(F.struct("fetched_at", "page_id", "item_index", *values)).alias("first")
    plays = saved(_timed_items(pages).groupBy("listener_id", "play_id").agg(first)
                  .select("listener_id", *(f"first.{value}" for value in values))
                  .withColumn("month", F.trunc("played_at", "month")).withColumn("day", F.to_date("played_at")))
    months = ["listener_id", "month"]
    totals = plays.groupBy(*months).agg(
        F.count("*").alias("plays"), (F.coalesce(F.sum("duration_ms"), F.lit(0)) / 60000).alias("minutes"))
    tracks = plays.where("track_id is not null").select(*months, "track_id").distinct()
    earliest = F.min("month").over(Window.partitionBy("listener_id", "track_id"))
    discoveries = tracks.withColumn("new", F.col("month") == earliest).groupBy(*months).agg(
        F.count("*").alias("distinct_tracks"), F.count_if("new").alias("new_tracks"))
    parts = [totals, discoveries, _favourite(plays, "track_id", "top_track_id"),
             _favourite(plays, "artist_id", "top_artist_id"), _favourite(plays, "day", "busiest_date")]
    return (reduce(lambda left, right: left.join(right, months, "left"), parts)
            .fillna(0, ["distinct_tracks", "new_tracks"]))


def listener_monthly_recap(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's month: time listened, favourite track and artist, busiest day and discoveries."""
    return compute_listener_monthly_recap(feed(spark, folder, *PLAY_FIELDS, "track.duration_ms", "track.album.artists"))


LISTENER_MONTHLY_RECAP_SQL = f"""
WITH {_TIMED_PLAYS_SQL},
f AS (SELECT * FROM timed WHERE played_at IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY listener_id, play_id ORDER BY fetched_at, page_id, item_index) = 1),
m AS (SELECT *, CAST(date_trunc('month', played_at) AS DATE) AS month, CAST(played_at AS DATE) AS day,
             CAST(date_trunc('month', min(played_at) OVER (PARTITION BY listener_id, track_id)) AS DATE) AS first_month FROM f),
t AS (SELECT listener_id, month, track_id FROM m WHERE track_id IS NOT NULL GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, track_id) = 1),
a AS (SELECT listener_id, month, artist_id FROM m WHERE artist_id IS NOT NULL GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, artist_id) = 1),
d AS (SELECT listener_id, month, day FROM m GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY listener_id, month ORDER BY count(*) DESC, day) = 1),
s AS (SELECT listener_id, month, count(*) AS plays, sum(coalesce(duration_ms, 0)) / 60000 AS minutes,
             count(DISTINCT track_id) AS distinct_tracks, count(DISTINCT track_id) FILTER (first_month = month) AS new_tracks
      FROM m GROUP BY ALL)
SELECT s.*, t.track_id AS top_track_id, a.artist_id AS top_artist_id, d.day AS busiest_date
FROM s LEFT JOIN t USING (listener_id, month) LEFT JOIN a USING (listener_id, month) LEFT JOIN d USING (listener_id, month)
"""


def compute_track_skip_rate(pages: DataFrame) -> DataFrame:
    """Per track, how many plays were followed by another one of the same listener before they could end.

    Plays are numbered per listener and joined with the next number, so no task holds
    all plays of a busy listener. A play without a known length, or without a next
    play, doesn't count.
    """
    plays = _timed_items(pages).groupBy("listener_id", "play_id").agg(
        F.min("played_at").alias("played_at"), F.min("track_id").alias("track_id"), F.max("duration_ms").alias("duration_ms"))
    ordered = saved(numbered(plays, "listener_id", ["played_at", "play_id"], "n"))
    following = ordered.select("listener_id", (F.col("n") - 1).alias("n"), F.col("played_at").alias("next_played_at"))
    waited = F.unix_micros(F.col("next_played_at").cast("timestamp")) - F.unix_micros(F.col("played_at").cast("timestamp"))
    return (ordered.where("track_id is not null and duration_ms is not null").join(following, ["listener_id", "n"])
            .groupBy("track_id").agg(F.count("*").alias("counted_plays"),
                                     F.count_if(waited < F.col("duration_ms") * 1000).alias("skipped_plays"))
            .withColumn("skip_rate", F.col("skipped_plays") / F.col("counted_plays")))


def track_skip_rate(spark: SparkSession, folder: str) -> DataFrame:
    """How often listeners moved on before a track could have ended."""
    return compute_track_skip_rate(feed(spark, folder, *PLAY_FIELDS, "track.duration_ms", "track.album.artists"))


TRACK_SKIP_RATE_SQL = f"""
WITH {_TIMED_PLAYS_SQL},
p AS (SELECT listener_id, play_id, min(track_id) AS track_id, min(played_at) AS played_at, max(duration_ms) AS duration_ms
      FROM timed WHERE played_at IS NOT NULL GROUP BY ALL),
n AS (SELECT *, lead(played_at) OVER (PARTITION BY listener_id ORDER BY played_at, play_id) AS next FROM p)
SELECT track_id, count(*) AS counted_plays, count(*) FILTER (epoch_us(next) - epoch_us(played_at) < duration_ms * 1000) AS skipped_plays,
       count(*) FILTER (epoch_us(next) - epoch_us(played_at) < duration_ms * 1000) / count(*) AS skip_rate
FROM n WHERE next IS NOT NULL AND duration_ms IS NOT NULL AND track_id IS NOT NULL GROUP BY ALL
"""


def compute_listener_sound_drift(pages: DataFrame, answers: DataFrame) -> DataFrame:
    """Per listener and week (from Monday), the mean sound of the plays and its change from the week before.

    Plays are counted per track first, so the features are joined once per listener,
    week and track and weighted by the count. NaN counts as unknown.
    """
    counts = (listener_plays(pages).groupBy("listener_id", F.to_date(F.date_trunc("week", "played_at")).alias("week_start"), "track_id")
              .agg(F.count("*").alias("n")))
    known = latest_features(answers).select(
        F.col("id").alias("track_id"), *(F.when(~F.isnan(name), F.col(name)).alias(name) for name in SOUND))
    weeks = counts.join(known, "track_id", "left").groupBy("listener_id", "week_start").agg(
        F.sum("n").alias("plays"),
        *((F.sum(F.col(name) * F.col("n")) / F.sum(F.when(F.col(name).isNotNull(), F.col("n")))).alias(f"avg_{name}")
          for name in SOUND))
    order = Window.partitionBy("listener_id").orderBy("week_start")
    follows = F.lag("week_start").over(order) == F.date_sub("week_start", 7)
    return weeks.select("*", *(F.when(follows, F.round(F.col(f"avg_{name}") - F.lag(f"avg_{name}").over(order), 9))
                               .alias(f"change_{name}") for name in SOUND))


def listener_sound_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How the sound of what a listener plays moves from week to week."""
    return compute_listener_sound_drift(feed(spark, folder, *PLAY_FIELDS), *tables(spark, folder, "audio_features"))


LISTENER_SOUND_DRIFT_SQL = f"""
WITH {LISTENER_PLAYS_SQL}, {LATEST_FEATURES_SQL},
w AS (SELECT listener_id, CAST(date_trunc('week', played_at) AS DATE) AS week_start, count(*) AS plays,
             {", ".join(f"avg({name}) FILTER (NOT isnan({name})) AS avg_{name}" for name in SOUND)}
      FROM lp LEFT JOIN latest ON latest.id = lp.track_id GROUP BY 1, 2)
SELECT w.*, {", ".join(f"round(w.avg_{name} - b.avg_{name}, 9) AS change_{name}" for name in SOUND)}
FROM w LEFT JOIN w b ON b.listener_id = w.listener_id AND b.week_start = w.week_start - 7
"""
