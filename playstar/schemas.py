"""Schemas of the feed, the feature service and the star schema.

The table specifications drive one generic loader instead of four copies:
each names the warehouse table, its key, the stored column types, and the
columns that decide which row wins when one new key carries several rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_ARTIST = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
])

# Read schema of one landed feed page: the fields that the warehouse and the reports use.
FEED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("listener_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("played_at", T.StringType()),
        T.StructField("track", T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("popularity", T.LongType()),
            T.StructField("type", T.StringType()),
            T.StructField("duration_ms", T.LongType()),
            T.StructField("artists", T.ArrayType(_ARTIST)),
            T.StructField("album", T.StructType([
                T.StructField("id", T.StringType()),
                T.StructField("name", T.StringType()),
                T.StructField("release_date", T.StringType()),
                T.StructField("album_type", T.StringType()),
                T.StructField("artists", T.ArrayType(_ARTIST)),
            ])),
        ])),
    ]))),
])

# Item fields that identify a play; the album tells whether the item is valid.
PLAY_FIELDS = ("played_at", "track.id", "track.album.id")
# Item fields that the star schema is made of. A track's own performers are not stored.
STORED_FIELDS = ("played_at", "track.id", "track.name", "track.popularity", "track.type", "track.duration_ms", "track.album")


def feed_page_schema(*item_fields: str) -> T.StructType:
    """The page schema with only the named item fields, such as ``track.album.id``, or those the warehouse stores.

    The optimizer does not prune fields of exploded items, so the reader is told
    which ones a job needs. A struct that is NULL stays NULL with any of its fields.
    """
    def narrowed(kind: T.DataType, paths: list[str]) -> T.DataType:
        if "" in paths:
            return kind
        if isinstance(kind, T.ArrayType):
            return T.ArrayType(narrowed(kind.elementType, paths))
        heads = {path.partition(".")[0] for path in paths}
        if heads - set(kind.fieldNames()):
            raise ValueError(f"unknown item fields: {sorted(heads - set(kind.fieldNames()))}")
        return T.StructType([
            T.StructField(field.name, narrowed(field.dataType, [path.partition(".")[2] for path in paths
                                                                if path.partition(".")[0] == field.name]))
            for field in kind.fields if field.name in heads])

    return T.StructType([T.StructField(field.name, narrowed(field.dataType, list(item_fields or STORED_FIELDS)))
                         if field.name == "items" else field for field in FEED_PAGE_SCHEMA.fields])


# The ten audio features stored on a track, in warehouse order.
FEATURE_COLUMNS = [
    "danceability", "energy", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence", "tempo", "key", "duration_ms",
]
# The seven ratio features (values in [0, 1]) used for similarity and clustering.
RATIO_FEATURES = [
    "danceability", "energy", "speechiness", "acousticness", "instrumentalness",
    "liveness", "valence",
]
# Fields of one answer of the audio-feature service (loudness is fetched but never stored).
SERVICE_FIELDS = [
    "danceability", "energy", "speechiness", "loudness", "acousticness",
    "instrumentalness", "liveness", "valence", "tempo", "key", "duration_ms",
]

FEATURE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType())]
    + [T.StructField(c, T.LongType() if c in ("key", "duration_ms") else T.DoubleType())
       for c in SERVICE_FIELDS]
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ALBUMS_STORED = _struct(("album_id", T.StringType()), ("name", T.StringType()),
                        ("release_date", T.DateType()), ("album_type", T.StringType()))
ALBUMS_STAGED = _struct(("album_id", T.StringType()), ("name", T.StringType()),
                        ("release_date", T.StringType()), ("album_type", T.StringType()))
ARTISTS_STORED = _struct(("artist_id", T.StringType()), ("name", T.StringType()),
                         ("artist_type", T.StringType()))
TRACKS_STORED = _struct(
    ("track_id", T.StringType()), ("name", T.StringType()), ("popularity", T.LongType()),
    ("track_type", T.StringType()),
    *[(c, T.LongType() if c in ("key", "duration_ms") else T.DoubleType())
      for c in FEATURE_COLUMNS])
PLAYS_STORED = _struct(("play_id", T.StringType()), ("track_id", T.StringType()),
                       ("album_id", T.StringType()), ("artist_id", T.StringType()),
                       ("played_at", T.TimestampNTZType()))
PLAYS_STAGED = _struct(("play_id", T.StringType()), ("track_id", T.StringType()),
                       ("album_id", T.StringType()), ("artist_id", T.StringType()),
                       ("played_at", T.StringType()))


@dataclass(frozen=True)
class TableSpec:
    """How one warehouse table is staged, keyed and stored."""

    name: str            # warehouse table name
    staged_name: str     # staged batch name
    key: str             # surrogate or natural key column
    staged: T.StructType  # columns of a staged batch (run_date excluded)
    stored: T.StructType  # columns and types of the warehouse table
    null_safe_key: bool  # whether a NULL key matches a stored NULL key

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.stored.fields]

    @property
    def order_columns(self) -> list[str]:
        """Non-key columns, in table order, that pick the winning row of a key."""
        return [c for c in self.columns if c != self.key]


ALBUMS = TableSpec("dim_albums", "staged_albums", "album_id", ALBUMS_STAGED, ALBUMS_STORED, True)
ARTISTS = TableSpec("dim_artists", "staged_artists", "artist_id", ARTISTS_STORED, ARTISTS_STORED, True)
TRACKS = TableSpec("dim_tracks", "staged_tracks", "track_id", TRACKS_STORED, TRACKS_STORED, True)
# play_id is never NULL (it is a hash), so plays use a plain equi-join.
PLAYS = TableSpec("fct_plays", "staged_plays", "play_id", PLAYS_STAGED, PLAYS_STORED, False)

# Load order: dimensions before facts, so a rerun after a failure is a repair.
STAR_SCHEMA = (ALBUMS, ARTISTS, TRACKS, PLAYS)
SPECS = {spec.name: spec for spec in STAR_SCHEMA}
