"""Column expressions: native Spark expressions, never Python UDFs."""

from playstar.functions.dates import complete_release_date, completed_release_text, release_date_precision
from playstar.functions.keys import play_key
from playstar.functions.nested import first_album_artist, has_album_artist
from playstar.functions.times import PLAYED_AT_PATTERN, hour_of, parse_played_at

__all__ = [
    "PLAYED_AT_PATTERN", "complete_release_date", "completed_release_text",
    "first_album_artist", "has_album_artist", "hour_of", "parse_played_at", "play_key", "release_date_precision",
]
