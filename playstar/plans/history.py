"""The history of each track's name, popularity and type, which loads into the warehouse never update."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from playstar.operators.unnest import valid_items
from playstar.plans.feed_reports import ITEMS_SQL, VALID_SQL
from playstar.sources.versions import VersionedTable
from playstar.sources.work import saved

VALUES = ["name", "popularity", "track_type"]
_SCHEMA = "track_id string, valid_from date, valid_to date, name string, popularity bigint, track_type string"


def _daily_values(pages: DataFrame) -> DataFrame:
    """What each track looked like on each day it was seen: its last item by fetch, page, then first position."""
    items = valid_items(pages, keep=("page_id", "fetched_at")).where("track.id is not null")
    values = F.struct(F.col("track.name").alias("name"), F.col("track.popularity").alias("popularity"), F.col("track.type").alias("track_type"))
    last = F.max_by(values, F.struct("fetched_at", "page_id", -F.col("item_index")))
    return (items.groupBy(F.col("track.id").alias("track_id"), F.to_date("fetched_at").alias("valid_from"))
            .agg(last.alias("last")).select("track_id", "valid_from", "last.*"))


def update_track_history(spark: SparkSession, pages: DataFrame, history: VersionedTable) -> DataFrame:
    """Add the days of landed pages to a table of track versions and return it.

    A version starts on the first day a track is seen and on each day its values
    differ from those of the day it was seen before. ``valid_to`` is the start of the
    next version, NULL for the current one. Each run takes the days after the last one
    in the table, so run it when a day is complete; a rerun changes nothing. Versions
    that are closed are never written again: a run adds those it closes and replaces the
    current ones, at once.
    """
    folders = history.folders()
    current = [folder for folder in folders if "/through=" in folder]
    if current:
        through = dt.date.fromisoformat(current[0].rpartition("=")[2])
        pages = pages.where(F.to_date("fetched_at") > F.lit(through))
    last_day = pages.agg(F.to_date(F.max("fetched_at"))).first()[0]
    if last_day is not None:
        seen = _daily_values(pages)
        if current:
            seen = seen.unionByName(history.read(current).drop("valid_to"))
        days = Window.partitionBy("track_id").orderBy("valid_from")
        starts = F.lag("valid_from").over(days).isNull()
        for value in VALUES:
            starts = starts | ~F.col(value).eqNullSafe(F.lag(value).over(days))
        versions = saved(seen.withColumn("starts", starts).where("starts").withColumn("valid_to", F.lead("valid_from").over(days))
                         .select("track_id", "valid_from", "valid_to", *VALUES))
        new = [history.write(versions.where("valid_to is not null")),
               history.write(versions.where("valid_to is null"), f"/through={last_day.isoformat()}")]
        history.commit(lambda now: [*(folder for folder in now if folder not in current), *new])
    return history.read(schema=spark.createDataFrame([], _SCHEMA).schema)


TRACK_HISTORY_SQL = f"""
WITH {ITEMS_SQL},
o AS (SELECT it.track.id AS track_id, CAST(fetched_at AS DATE) AS day, it.track.name AS name, it.track.popularity AS popularity,
             it.track.type AS track_type, row_number() OVER (PARTITION BY it.track.id, CAST(fetched_at AS DATE)
               ORDER BY fetched_at DESC, page_id DESC, item_index) AS n
      FROM items WHERE {VALID_SQL} AND it.track.id IS NOT NULL),
s AS (SELECT *, lag(day) OVER days IS NULL OR {" OR ".join(f"{v} IS DISTINCT FROM lag({v}) OVER days" for v in VALUES)} AS starts
      FROM o WHERE n = 1 WINDOW days AS (PARTITION BY track_id ORDER BY day))
SELECT track_id, day AS valid_from, lead(day) OVER (PARTITION BY track_id ORDER BY day) AS valid_to, name, popularity, track_type
FROM s WHERE starts
"""
