"""Checks and views over the staged daily batches, before and after they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.functions import play_key
from playstar.operators.incremental import conform, pick_one_per_key
from playstar.schemas import TRACKS
from playstar.plans.common import tables

STAGED_KEYS = (("staged_albums", "album_id"), ("staged_artists", "artist_id"),
               ("staged_tracks", "track_id"), ("staged_plays", "play_id"))


def compute_staged_day_summary(frames: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, key in STAGED_KEYS:
        parts.append(frames[name].groupBy("run_date").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
            F.countDistinct(key).alias("distinct_keys"),
            F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("null_keys")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("table_name", "run_date", "rows", "distinct_keys", "null_keys")


def staged_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged table and run date: rows, distinct keys and rows without a key."""
    names = [n for n, _ in STAGED_KEYS]
    return compute_staged_day_summary(dict(zip(names, tables(spark, folder, *names))))


STAGED_DAY_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, run_date, count(*) AS rows, count(DISTINCT {key}) AS distinct_keys,
       count(*) - count({key}) AS null_keys FROM {name} GROUP BY run_date""" for name, key in STAGED_KEYS)


def compute_unloaded_staged_plays(staged_plays: DataFrame, fct_plays: DataFrame) -> DataFrame:
    staged = staged_plays.select("run_date", "play_id").distinct()
    stored = fct_plays.select("play_id").distinct().withColumn("_stored", F.lit(True))
    return (staged.join(stored, "play_id", "left").groupBy("run_date")
            .agg(F.count(F.lit(1)).alias("staged"),
                 F.count(F.when(F.col("_stored").isNull(), F.lit(1))).alias("unloaded")))


def unloaded_staged_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Per run date: staged play keys and those the warehouse does not hold yet."""
    return compute_unloaded_staged_plays(*tables(spark, folder, "staged_plays", "fct_plays"))


UNLOADED_STAGED_PLAYS_SQL = """
WITH s AS (SELECT DISTINCT run_date, play_id FROM staged_plays)
SELECT run_date, count(*) AS staged, count(*) FILTER (WHERE play_id NOT IN (SELECT play_id FROM fct_plays)) AS unloaded
FROM s GROUP BY 1
"""


def compute_track_popularity_drift(staged_tracks: DataFrame) -> DataFrame:
    pop = F.col("popularity").cast("bigint")
    return (staged_tracks.where(F.col("track_id").isNotNull()).groupBy("track_id")
            .agg(F.countDistinct("run_date").alias("run_dates"), F.min(pop).alias("min_popularity"),
                 F.max(pop).alias("max_popularity"), F.countDistinct(pop).alias("distinct_values")))


def track_popularity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged track: run dates and how its popularity moved across them."""
    return compute_track_popularity_drift(*tables(spark, folder, "staged_tracks"))


TRACK_POPULARITY_DRIFT_SQL = """
SELECT track_id, count(DISTINCT run_date) AS run_dates, min(CAST(popularity AS BIGINT)) AS min_popularity,
       max(CAST(popularity AS BIGINT)) AS max_popularity, count(DISTINCT CAST(popularity AS BIGINT)) AS distinct_values
FROM staged_tracks WHERE track_id IS NOT NULL GROUP BY 1
"""


def compute_verify_play_keys(staged_plays: DataFrame) -> DataFrame:
    rows = staged_plays.select("play_id", "track_id", "played_at", "run_date").distinct()
    expected = play_key("track_id", "played_at")
    return (rows.withColumn("expected_play_id", expected)
            .where(~F.col("play_id").eqNullSafe(F.col("expected_play_id"))))


def verify_play_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Staged plays whose key is not the hash of their track id and raw time."""
    return compute_verify_play_keys(*tables(spark, folder, "staged_plays"))


VERIFY_PLAY_KEYS_SQL = """
WITH r AS (SELECT DISTINCT play_id, track_id, played_at, run_date FROM staged_plays)
SELECT *, md5(coalesce(track_id, 'None') || '-' || coalesce(played_at, 'None')) AS expected_play_id
FROM r WHERE play_id IS DISTINCT FROM md5(coalesce(track_id, 'None') || '-' || coalesce(played_at, 'None'))
"""


def dedupe_staged_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Staged play rows with exact repeats (all six columns equal) removed."""
    return tables(spark, folder, "staged_plays")[0].distinct()


DEDUPE_STAGED_PLAYS_SQL = "SELECT DISTINCT play_id, track_id, album_id, artist_id, played_at, run_date FROM staged_plays"


def conform_staged_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The staged track batch checked by column name and cast to the stored types."""
    staged = tables(spark, folder, "staged_tracks")[0]
    return conform(staged, TRACKS.stored, "staged_tracks", required=("run_date",))


_TRACK_COLUMNS_SQL = ", ".join(
    f"CAST({c} AS BIGINT) AS {c}" if c in ("popularity", "key", "duration_ms") else c for c in TRACKS.columns)

CONFORM_STAGED_TRACKS_SQL = f"SELECT {_TRACK_COLUMNS_SQL}, run_date FROM staged_tracks"


def pick_track_version(spark: SparkSession, folder: str) -> DataFrame:
    """One deterministic row per staged track id (first by the non-key columns, NULLs last)."""
    staged = conform(tables(spark, folder, "staged_tracks")[0], TRACKS.stored, "staged_tracks", required=("run_date",))
    return pick_one_per_key(staged.drop("run_date"), TRACKS.key, TRACKS.order_columns)


PICK_TRACK_VERSION_SQL = f"""
WITH c AS (SELECT {_TRACK_COLUMNS_SQL} FROM staged_tracks),
r AS (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in TRACKS.order_columns)}) AS rn FROM c)
SELECT {", ".join(TRACKS.columns)} FROM r WHERE rn = 1
"""
