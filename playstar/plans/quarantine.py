"""Second chances for items that an ingest set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playstar.functions import parse_played_at
from playstar.operators import extract
from playstar.plans.feed_reports import ITEMS_SQL, PLAY_ID_SQL, REASON_SQL, parsed_time_sql
from playstar.plans.loading import load_albums, load_artists, load_plays, load_tracks
from playstar.sources.versions import VersionedTable
from playstar.sources.warehouse import Warehouse
from playstar.sources.work import saved

# The end of a time that is written with its distance from UTC instead of a Z.
OFFSET_PATTERN = r"([+-])(0[0-9]|1[0-4]):([0-5][0-9])\z"


def utc_time(played_at: Column) -> Column:
    """The UTC wall-clock time of a text that ends in Z or in an offset such as +02:00; NULL for others."""
    hours, minutes = (F.regexp_extract(played_at, OFFSET_PATTERN, part).cast("int") for part in (2, 3))
    sign = F.when(F.regexp_extract(played_at, OFFSET_PATTERN, 1) == "-", -1).otherwise(1)
    local = parse_played_at(F.regexp_replace(played_at, OFFSET_PATTERN, "Z"))
    return F.when(played_at.rlike(OFFSET_PATTERN), local - F.make_dt_interval(F.lit(0), sign * hours, sign * minutes)).otherwise(parse_played_at(played_at))


def release_quarantine(spark: SparkSession, quarantine: VersionedTable, answers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load the quarantined items that can be saved and take them out of the quarantine.

    Saved are plays of albums with an unusable release date, which is stored as NULL, and
    plays whose time has an offset, which is converted to UTC. Their play key stays that of
    the text as it landed. Unseen albums, artists and tracks are loaded before the plays; the
    items leave the quarantine last, so a run that stopped can be repeated. All others stay
    there unchanged.

    Returns the inserted plays, each with the reason it was held back for.
    """
    folders = quarantine.folders()
    held = quarantine.read(folders)
    can_go = (F.col("reason") == "bad_release_date") | ((F.col("reason") == "bad_played_at") & utc_time(F.col("played_at")).isNotNull())
    can_go = F.coalesce(can_go, F.lit(False))
    items = saved(held.where(can_go))
    load_albums(spark, warehouse, extract.extract_albums(items), "null")
    load_artists(spark, warehouse, extract.extract_artists(items), "null")
    load_tracks(spark, warehouse, extract.extract_tracks(items, answers), "null")
    plays = extract.extract_plays(items, ("reason",))
    in_utc = F.concat(F.translate(utc_time(F.col("played_at")).cast("string"), " ", "T"), F.lit("Z"))
    inserted = load_plays(spark, warehouse, plays.drop("reason").withColumn("played_at", in_utc), "fail").inserted
    quarantine.rewrite(folders, quarantine.write(held.where(~can_go)))
    return inserted.join(plays.groupBy("play_id").agg(F.min("reason").alias("reason")), "play_id")


_OFFSET_SQL = "regexp_matches(it.played_at, '[+-](0[0-9]|1[0-4]):[0-5][0-9]$')"
_LOCAL_SQL = parsed_time_sql("(substr(it.played_at, 1, length(it.played_at) - 6) || 'Z')")

RELEASED_PLAYS_SQL = f"""
WITH {ITEMS_SQL},
i AS (SELECT {PLAY_ID_SQL} AS play_id, it.track.id AS track_id, it.track.album.id AS album_id, it.track.album.artists[1].id AS artist_id,
             {REASON_SQL} AS reason, {parsed_time_sql('it.played_at')} AS utc,
             CASE WHEN {_OFFSET_SQL} THEN {_LOCAL_SQL} - CAST(right(it.played_at, 6)[1] || '1' AS INTEGER)
               * (CAST(right(it.played_at, 5)[1:2] AS INTEGER) * 60 + CAST(right(it.played_at, 2) AS INTEGER)) * INTERVAL 1 MINUTE END AS moved
      FROM items)
SELECT play_id, track_id, album_id, artist_id, coalesce(utc, moved) AS played_at, reason FROM i
WHERE (reason = 'bad_release_date' OR (reason = 'bad_played_at' AND moved IS NOT NULL))
  AND play_id NOT IN (SELECT play_id FROM fct_plays) AND play_id NOT IN (SELECT play_id FROM i WHERE reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY play_id ORDER BY track_id NULLS LAST, album_id NULLS LAST, artist_id NULLS LAST) = 1
"""
