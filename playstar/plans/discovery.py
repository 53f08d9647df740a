"""Songs behind several releases, new albums that a listener missed, and listeners of similar taste."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from playstar.functions import complete_release_date, first_album_artist, parse_played_at, play_key
from playstar.operators.listening import listener_plays
from playstar.operators.overlap import closest_sets
from playstar.operators.unnest import valid_items
from playstar.plans.common import feed
from playstar.plans.feed_reports import ITEMS_SQL, VALID_SQL, completed_date_sql
from playstar.plans.listening_reports import LISTENER_PLAYS_SQL
from playstar.schemas import PLAY_FIELDS
from playstar.sources.versions import VersionedTable
from playstar.sources.work import saved

SONG_FIELDS = (*PLAY_FIELDS, "track.name", "track.artists")
_NEWEST_SQL = "ORDER BY fetched_at DESC, page_id DESC, item_index"
# RE2 knows no class for the white space of Unicode, so its characters are listed.
_SPACE_SQL = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _newest(*values: Column) -> Column:
    """Aggregate: the values of the item that landed last; of one page, the item nearest to its top."""
    return F.max_by(F.struct(*values), F.struct("fetched_at", "page_id", -F.col("item_index"))).alias("newest")


def comparable_name(name: Column) -> Column:
    """A name in lower case with single spaces between its words; NULL when it is blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " ")), F.lit(""))


def merge_track_releases(pages: DataFrame, songs: VersionedTable) -> DataFrame:
    """Replace ``songs`` by one row per track with the song it belongs to, and add up the plays of each song.

    Tracks of one performer whose names differ only in case or white space are releases of
    one song, named after its smallest track id. Accents, punctuation and additions such as
    "(Live)" tell songs apart. A track without a name or performer is a song of its own.

    The table holds track_id, song_id and releases (tracks of the song). The result adds the
    plays of the track and of its song, counted once per listener and play.
    """
    tracks = saved(valid_items(pages, keep=("page_id", "fetched_at")).where("track.id is not null")
                   .groupBy(F.col("track.id").alias("track_id"))
                   .agg(_newest(comparable_name(F.col("track.name")).alias("title"), F.get("track.artists", 0)["id"].alias("performer")))
                   .select("track_id", "newest.*"))
    releases = tracks.where("title is not null and performer is not null").groupBy("performer", "title").agg(
        F.min("track_id").alias("song_id"), F.count("*").alias("releases"))
    songs.replace(tracks.join(releases, ["performer", "title"], "left").select(
        "track_id", F.coalesce("song_id", "track_id").alias("song_id"), F.coalesce("releases", F.lit(1)).alias("releases")))
    plays = listener_plays(pages).groupBy("track_id").agg(F.count("*").alias("plays"))
    played = saved(songs.read().join(plays, "track_id", "left").fillna(0, ["plays"]))
    return played.join(played.groupBy("song_id").agg(F.sum("plays").alias("song_plays")), "song_id").select(
        "track_id", "song_id", "releases", "plays", "song_plays")


MERGE_TRACK_RELEASES_SQL = f"""
WITH {LISTENER_PLAYS_SQL},
t AS (SELECT it.track.id AS track_id, nullif(trim(regexp_replace(lower(it.track.name), '{_SPACE_SQL}', ' ', 'g')), '') AS title,
             it.track.artists[1].id AS performer FROM items WHERE {VALID_SQL} AND it.track.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY it.track.id {_NEWEST_SQL}) = 1),
s AS (SELECT track_id, CASE WHEN title IS NULL OR performer IS NULL THEN track_id END AS alone, title, performer,
             (SELECT count(*) FROM lp WHERE lp.track_id = t.track_id) AS plays FROM t)
SELECT track_id, min(track_id) OVER song AS song_id, count(*) OVER song AS releases, plays, CAST(sum(plays) OVER song AS BIGINT) AS song_plays
FROM s WINDOW song AS (PARTITION BY alone, CASE WHEN alone IS NULL THEN title END, CASE WHEN alone IS NULL THEN performer END)
"""


def compute_unheard_new_releases(pages: DataFrame) -> DataFrame:
    """Albums that came out after a listener first played the artist, and that the listener hasn't played.

    An album's name, date and first artist are those of the item that landed last. A play
    belongs to every album its items name. Only listeners' totals per artist meet the
    artist's albums, so a much played artist costs one row per listener.
    """
    items = valid_items(pages).where("track.album.id is not null")
    album_id = F.col("track.album.id").alias("album_id")
    albums = saved(items.groupBy(album_id).agg(_newest(
        F.col("track.album.name").alias("album_name"), first_album_artist()["id"].alias("artist_id"),
        complete_release_date(F.col("track.album.release_date")).alias("release_date")))
        .select("album_id", "newest.*").where("artist_id is not null"))
    plays = saved(items.select("listener_id", album_id, play_key(F.col("track.id"), F.col("played_at")).alias("play_id"),
                               parse_played_at("played_at").alias("played_at")).where("played_at is not null").distinct())
    by_artist = (plays.join(albums.select("album_id", "artist_id"), "album_id")
                 .groupBy("listener_id", "artist_id", "play_id").agg(F.min("played_at").alias("played_at"))
                 .groupBy("listener_id", "artist_id").agg(F.to_date(F.min("played_at")).alias("since"), F.count("*").alias("artist_plays")))
    later = by_artist.join(albums.where("release_date is not null"), "artist_id").where("release_date > since")
    return later.join(plays.select("listener_id", "album_id").distinct(), ["listener_id", "album_id"], "left_anti").select(
        "listener_id", "album_id", "album_name", "artist_id", "release_date", "artist_plays")


def unheard_new_releases(spark: SparkSession, folder: str) -> DataFrame:
    """New albums of artists a listener knows, to tell them about."""
    return compute_unheard_new_releases(feed(spark, folder, *PLAY_FIELDS, "track.album"))


UNHEARD_NEW_RELEASES_SQL = f"""
WITH {LISTENER_PLAYS_SQL},
a AS (SELECT it.track.album.id AS album_id, it.track.album.name AS album_name, it.track.album.artists[1].id AS artist_id,
             {completed_date_sql('it.track.album.release_date')} AS release_date
      FROM items WHERE {VALID_SQL} AND it.track.album.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY it.track.album.id {_NEWEST_SQL}) = 1),
p AS (SELECT DISTINCT i.listener_id, lp.play_id, lp.played_at, i.album_id
      FROM (SELECT listener_id, md5(coalesce(it.track.id, 'None') || '-' || coalesce(it.played_at, 'None')) AS play_id,
                   it.track.album.id AS album_id FROM items WHERE {VALID_SQL}) i JOIN lp USING (listener_id, play_id)),
k AS (SELECT listener_id, artist_id, CAST(min(played_at) AS DATE) AS since, count(DISTINCT play_id) AS artist_plays
      FROM p JOIN a USING (album_id) WHERE artist_id IS NOT NULL GROUP BY ALL)
SELECT listener_id, album_id, album_name, artist_id, release_date, artist_plays FROM k JOIN a USING (artist_id)
WHERE release_date > since AND NOT EXISTS (SELECT 1 FROM p WHERE p.listener_id = k.listener_id AND p.album_id = a.album_id)
"""


def compute_listener_taste_matches(pages: DataFrame, matches: int = 5) -> DataFrame:
    """Each listener's nearest others by the share of tracks that both have played."""
    tracks = listener_plays(pages).where("track_id is not null").select("listener_id", "track_id").distinct()
    return closest_sets(tracks, "listener_id", "track_id", matches).select(
        "listener_id", "rank", F.col("match").alias("match_id"), F.col("shared").alias("shared_tracks"), "similarity")


def listener_taste_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The five listeners whose taste is closest to each listener's."""
    return compute_listener_taste_matches(feed(spark, folder, *PLAY_FIELDS))


LISTENER_TASTE_MATCHES_SQL = f"""
WITH {LISTENER_PLAYS_SQL},
t AS (SELECT DISTINCT listener_id, track_id FROM lp WHERE track_id IS NOT NULL),
n AS (SELECT listener_id, count(*) AS tracks FROM t GROUP BY 1),
s AS (SELECT a.listener_id, b.listener_id AS match_id, count(*) AS shared_tracks
      FROM t a JOIN t b ON a.track_id = b.track_id AND a.listener_id <> b.listener_id GROUP BY ALL),
j AS (SELECT s.*, shared_tracks / (x.tracks + y.tracks - shared_tracks) AS similarity
      FROM s JOIN n x ON x.listener_id = s.listener_id JOIN n y ON y.listener_id = s.match_id)
SELECT listener_id, CAST(row_number() OVER nearest AS INTEGER) AS rank, match_id, shared_tracks, similarity
FROM j WINDOW nearest AS (PARTITION BY listener_id ORDER BY similarity DESC, match_id) QUALIFY rank <= 5
"""
