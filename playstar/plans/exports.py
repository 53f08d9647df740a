"""Wide tables for people who work outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playstar.sources.versions import VersionedTable

_DIMENSIONS = {
    "track_id": {"name": "track_name", "popularity": "popularity", "duration_ms": "duration_ms"},
    "album_id": {"name": "album_name", "album_type": "album_type", "release_date": "release_date"},
    "artist_id": {"name": "artist_name"},
}


def export_play_history(plays: DataFrame, tracks: DataFrame, albums: DataFrame, artists: DataFrame,
                        export: VersionedTable) -> DataFrame:
    """Replace ``export`` by one row per stored play with its track, album and artist, and return it.

    Every play stays, once: each dimension is reduced to one row per key first, and a
    play whose key is NULL or unknown gets NULLs. Readers see the earlier export until
    the new one is whole.
    """
    wide = plays.select("play_id", "played_at", *_DIMENSIONS)
    for (key, columns), dimension in zip(_DIMENSIONS.items(), (tracks, albums, artists)):
        one_each = dimension.where(F.col(key).isNotNull()).dropDuplicates([key])
        wide = wide.join(one_each.select(key, *(F.col(old).alias(new) for old, new in columns.items())), key, "left")
    export.replace(wide.select("play_id", "played_at", *(name for key, columns in _DIMENSIONS.items()
                                                         for name in (key, *columns.values()))))
    return export.read()


PLAY_HISTORY_SQL = """
SELECT p.play_id, p.played_at, p.track_id, t.name AS track_name, t.popularity, t.duration_ms, p.album_id, a.name AS album_name,
       a.album_type, a.release_date, p.artist_id, r.name AS artist_name
FROM fct_plays p LEFT JOIN dim_tracks t USING (track_id) LEFT JOIN dim_albums a USING (album_id)
LEFT JOIN (SELECT DISTINCT artist_id, name FROM dim_artists) r USING (artist_id)
"""
