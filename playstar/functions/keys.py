"""Stable surrogate key of a play."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _text_or_none(col: Column) -> Column:
    # A missing part is written as the four characters None, so the key of an
    # item without an id or time is still defined and stable.
    return F.coalesce(col, F.lit("None"))


def play_key(track_id: Column | str, played_at: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 text ``{track_id}-{played_at}``.

    The raw played_at text is hashed (before any parsing), and no listener is
    part of the key, so the same item landed twice always gets the same key.
    """
    track_id = F.col(track_id) if isinstance(track_id, str) else track_id
    played_at = F.col(played_at) if isinstance(played_at, str) else played_at
    return F.md5(F.concat(_text_or_none(track_id), F.lit("-"), _text_or_none(played_at)))
