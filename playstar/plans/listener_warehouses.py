"""A star schema of their own for each listener."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from playstar.operators import extract
from playstar.operators.features import attach_features
from playstar.operators.incremental import conform, pick_one_per_key
from playstar.operators.unnest import valid_items
from playstar.plans.feed_reports import ITEMS_SQL, PLAY_ID_SQL, VALID_SQL
from playstar.plans.loading import to_warehouse_rows
from playstar.schemas import ALBUMS, ARTISTS, PLAYS, STAR_SCHEMA, TRACKS, TableSpec
from playstar.sources.versions import VersionedTable
from playstar.sources.work import saved

OWNER = "listener_id"


class ListenerWarehouses:
    """The four warehouse tables of every listener.

    The rows of all listeners share files that are sorted by listener, as a folder for each
    would mean millions of tiny files. Reading one listener's table skips the others' rows
    by the files' statistics.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{spec.name}")

    def read_all(self, spec: TableSpec) -> DataFrame:
        """The table of all listeners, with their ``listener_id`` first; empty before the first load."""
        return self._table(spec).read(schema=T.StructType([T.StructField(OWNER, T.LongType()), *spec.stored.fields]))

    def read(self, spec: TableSpec, listener_id: int) -> DataFrame:
        """One listener's table, in the layout of the warehouse."""
        return self.read_all(spec).where(F.col(OWNER) == listener_id).drop(OWNER)

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Append typed rows, in ranges of listener and key, so that a busy listener fills several tasks."""
        typed = conform(rows, spec.stored, f"rows for {spec.name}", required=(OWNER,)).select(OWNER, *spec.columns)
        self._table(spec).append(typed.repartitionByRange(OWNER, spec.key).sortWithinPartitions(OWNER, spec.key))


def load_listener_warehouses(pages: DataFrame, answers: DataFrame, warehouses: ListenerWarehouses) -> DataFrame:
    """Load landed pages into the warehouses of their listeners, and count what each of them holds.

    The rules are those of an ingest that stores NULL for dates and times it can't convert,
    but a key is stored once per listener: play keys name no listener, so in a common
    warehouse two people who play one track at the same moment share one play. Albums,
    artists and tracks load before plays. Stored rows never change, and a rerun adds nothing.

    Returns one row per listener with a page: listener_id, staged_items (of these pages),
    and the rows of their albums, artists, tracks and plays after the load.
    """
    items = valid_items(pages, keep=(OWNER,)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = pages.select(OWNER).distinct().join(items.groupBy(OWNER).agg(F.count("*").alias("staged_items")), OWNER, "left")
        counts = saved(counts)
        staged = {ALBUMS: extract.extract_albums, ARTISTS: extract.extract_artists, TRACKS: extract.extract_track_rows, PLAYS: extract.extract_plays}
        for spec in STAR_SCHEMA:
            rows = staged[spec](items, (OWNER,))
            order = [name for name in spec.order_columns if name in rows.columns]
            picked = pick_one_per_key(rows, spec.key, order, within=(OWNER,))
            stored = warehouses.read_all(spec).select(F.col(OWNER).alias("owner"), F.col(spec.key).alias("stored_key"))
            new = picked.join(stored, (F.col(OWNER) == F.col("owner")) & F.col(spec.key).eqNullSafe(F.col("stored_key")), "left_anti")
            # Tracks get their features last: all rows of a track have the same ones.
            new = attach_features(new, answers) if spec is TRACKS else new
            warehouses.append(spec, to_warehouse_rows(spec, saved(new), (OWNER,)))
    finally:
        items.unpersist()
    for spec in STAR_SCHEMA:
        name = spec.name.partition("_")[2]
        counts = counts.join(warehouses.read_all(spec).groupBy(OWNER).agg(F.count("*").alias(name)), OWNER, "left")
    return counts.fillna(0)


LISTENER_WAREHOUSES_SQL = f"""
WITH {ITEMS_SQL}, v AS (SELECT * FROM items WHERE {VALID_SQL}),
k AS (SELECT listener_id, 'album' AS kind, it.track.album.id AS key FROM v UNION
      SELECT listener_id, 'artist', it.track.album.artists[1].id FROM v WHERE len(it.track.album.artists) > 0 UNION
      SELECT listener_id, 'track', it.track.id FROM v UNION SELECT listener_id, 'play', {PLAY_ID_SQL} FROM v)
SELECT listener_id, (SELECT count(*) FROM v WHERE v.listener_id = p.listener_id) AS staged_items,
  {", ".join(f"(SELECT count(*) FROM k WHERE k.listener_id = p.listener_id AND kind = '{kind}') AS {kind}s" for kind in ("album", "artist", "track", "play"))}
FROM (SELECT DISTINCT listener_id FROM feed_pages) p
"""
