"""Projections of feed items into the four staged layouts.

Each emits one row per valid item (duplicates included, strings raw), as the
staging area keeps them; deduplication happens at load time. Columns of the items
that are named in ``keep`` come first, unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playstar.functions import first_album_artist, has_album_artist, play_key
from playstar.operators.features import attach_features


def extract_albums(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    album = F.col("track.album")
    return items.select(*keep, album.getField("id").alias("album_id"),
                        album.getField("name").alias("name"),
                        album.getField("release_date").alias("release_date"),
                        album.getField("album_type").alias("album_type"))


def extract_artists(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The album's first artist; items whose album lists no artist give no row, a NULL first element gives one of NULLs."""
    return (items.where(has_album_artist("track")).select(*keep, first_album_artist("track").alias("artist"))
            .select(*keep, F.col("artist.id").alias("artist_id"),
                    F.col("artist.name").alias("name"),
                    F.col("artist.type").alias("artist_type")))


def extract_track_rows(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Track columns of the items, before features are attached."""
    track = F.col("track")
    return items.select(*keep, track.getField("id").alias("track_id"),
                        track.getField("name").alias("name"),
                        track.getField("popularity").alias("popularity"),
                        track.getField("type").alias("track_type"))


def extract_tracks(items: DataFrame, features: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Track rows with the ten features of the service's latest answer (NULL when none)."""
    return attach_features(extract_track_rows(items, keep), features)


def extract_plays(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Play rows keyed by the stable hash of track id and raw play time."""
    return items.select(*keep, play_key(F.col("track.id"), F.col("played_at")).alias("play_id"),
                        F.col("track.id").alias("track_id"),
                        F.col("track.album.id").alias("album_id"),
                        first_album_artist("track").getField("id").alias("artist_id"),
                        F.col("played_at"))
