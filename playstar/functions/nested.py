"""Access to nested feed fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def first_album_artist(track: Column | str = "track") -> Column:
    """The first credited artist of the track's album, NULL for an empty or NULL list.

    The warehouse's artist is the album's first artist, never the track's own
    performer. ``get`` is used because ``[0]`` fails on an empty list in ANSI mode.
    """
    track = F.col(track) if isinstance(track, str) else track
    return F.get(track.getField("album").getField("artists"), 0)


def has_album_artist(track: Column | str = "track") -> Column:
    """True when the album's artist list has an element, even a NULL one."""
    track = F.col(track) if isinstance(track, str) else track
    return F.coalesce(F.size(track.getField("album").getField("artists")) > 0, F.lit(False))
