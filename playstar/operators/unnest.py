"""One row per feed item, and the validity rules a load applies to items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from playstar.functions import complete_release_date, parse_played_at


def unnest_items(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "listener_id", "fetched_at")) -> DataFrame:
    """Explode ``items``: one row per element, with its 0-based position.

    An empty or NULL list yields no rows; repeated items stay repeated. The
    explode keeps only the page columns named in ``keep``, so the scan reads
    nothing else; of ``played_at`` and ``track``, those that the pages were read with.
    """
    fields = pages.schema["items"].dataType.elementType.fieldNames()
    return (pages.select(*keep, F.posexplode("items").alias("item_index", "item"))
            .select(*keep, F.col("item_index").cast("int").alias("item_index"),
                    *(F.col(f"item.{name}").alias(name) for name in ("played_at", "track") if name in fields)))


def is_valid_item(track: Column | str = "track") -> Column:
    """An item a load can take: it names a track and the track names an album."""
    track = F.col(track) if isinstance(track, str) else track
    return track.isNotNull() & track.getField("album").isNotNull()


def valid_items(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "listener_id", "fetched_at")) -> DataFrame:
    """Items with a track and an album; the others are quarantined by :func:`item_rejection`."""
    return unnest_items(pages, keep).where(is_valid_item())


def item_rejection(played_at: Column | str = "played_at", track: Column | str = "track") -> Column:
    """First reason a load would reject an item, or NULL when it passes.

    Order: no_track, no_album, bad_played_at, bad_release_date. An empty or
    NULL album artist list is not a failure.
    """
    played_at = F.col(played_at) if isinstance(played_at, str) else played_at
    track = F.col(track) if isinstance(track, str) else track
    album = track.getField("album")
    return (F.when(track.isNull(), F.lit("no_track"))
            .when(album.isNull(), F.lit("no_album"))
            .when(parse_played_at(played_at).isNull(), F.lit("bad_played_at"))
            .when(complete_release_date(album.getField("release_date")).isNull(),
                  F.lit("bad_release_date")))
