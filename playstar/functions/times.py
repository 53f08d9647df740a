"""Parsing of the feed's played_at text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO-8601 instant written in UTC with a literal Z, with 0 to 6 fraction digits; there is no year 0.
PLAYED_AT_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def parse_played_at(col: Column | str) -> Column:
    """The written wall-clock time as TIMESTAMP_NTZ, or NULL.

    The pattern guard rejects offsets, missing zones and junk; the cast to a
    zone-less timestamp never applies the session time zone and yields NULL
    for impossible calendar values (Feb 30, hour 24, second 60).
    """
    col = F.col(col) if isinstance(col, str) else col
    return F.when(col.rlike(PLAYED_AT_PATTERN), col.try_cast("timestamp_ntz"))


def hour_of(col: Column | str) -> Column:
    """The full hour of a zone-less timestamp; the session time zone plays no part."""
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.day(col), F.hour(col), F.lit(0), F.lit(0))
