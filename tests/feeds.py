"""Small hand-built feeds for tests. Track, album and artist ids and names are made up for the tests."""

from __future__ import annotations

import datetime as dt

from playstar.schemas import FEED_PAGE_SCHEMA

FETCHED = dt.datetime(2022, 9, 12, 10, 0, 0)


def artist(i: str | None) -> dict:
    return {"id": i, "name": None if i is None else f"Artist {i}", "type": "artist"}


def item(track: str | None, popularity: int | None, album: str | None, release: str | None,
         artists: list[str | None] | None, played_at: str | None) -> dict:
    album_struct = None if album is None else {
        "id": album, "name": f"Album {album}", "release_date": release, "album_type": "album",
        "artists": None if artists is None else [artist(a) for a in artists]}
    return {"played_at": played_at,
            "track": {"id": track, "name": f"Track {track}", "popularity": popularity, "type": "track",
                      "album": album_struct}}


# A five-item example feed: a repeated item, a popularity change,
# a year-only release date and an album with two credited artists.
SMALL_FEED_ITEMS = [
    item("t1", 50, "a1", "2020-01", ["r1", "r9"], "2022-09-11T08:15:30.123Z"),
    item("t1", 50, "a1", "2020-01", ["r1", "r9"], "2022-09-11T08:15:30.123Z"),
    item("t1", 51, "a1", "2020-01", ["r1", "r9"], "2022-09-11T08:20:00.000Z"),
    item("t2", 70, "a2", "2000", ["r2"], "2022-09-11T08:25:00.500Z"),
    item("t3", 10, "a3", "2019-06-21", ["r2"], "2022-09-12T09:00:00.250Z"),
]

SMALL_FEED_PLAY_IDS = {
    "e62adceb893ffd95cacee492c2d8fa42", "124a7cfab44ebd3243b55fa52c40d981",
    "14395c463e7fce90db4e323baed7c8a9", "c9b76af297d94e6c84ce0140c7a67e42",
}


def pages(spark, items_per_page: list[list[dict]], listener: int = 1, fetched: dt.datetime = FETCHED):
    rows = [{"page_id": i + 1, "listener_id": listener, "fetched_at": fetched, "items": items}
            for i, items in enumerate(items_per_page)]
    return spark.createDataFrame(rows, FEED_PAGE_SCHEMA)


def features(spark, answers: list[tuple]):
    """Service answers: (id, value for all ratio features, fetched_at)."""
    rows = [(i, v, v, v, -5.0, v, v, v, v, 120.0 if v is not None else None, 5 if v is not None else None,
             200000 if v is not None else None, at) for i, v, at in answers]
    return spark.createDataFrame(rows, "id string, danceability double, energy double, speechiness double, "
                                       "loudness double, acousticness double, instrumentalness double, "
                                       "liveness double, valence double, tempo double, key bigint, "
                                       "duration_ms bigint, fetched_at timestamp_ntz")
