"""Erasing listeners from landed pages, staged plays and stored plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from playstar.functions import play_key
from playstar.operators.unnest import valid_items
from playstar.plans.feed_reports import ITEMS_SQL, PLAY_ID_SQL, VALID_SQL
from playstar.schemas import PLAYS
from playstar.sources.staging import StagingArea
from playstar.sources.versions import VersionedTable
from playstar.sources.warehouse import Warehouse
from playstar.sources.work import saved


def _carried(pages: DataFrame) -> DataFrame:
    """Which listeners' pages carry which play, once each; plays name no listener, so only pages can tell."""
    return valid_items(pages, keep=("listener_id",)).select(
        "listener_id", play_key(F.col("track.id"), F.col("played_at")).alias("play_id")).distinct()


def erasure_effects(pages: DataFrame, staged_plays: DataFrame, stored_plays: DataFrame) -> DataFrame:
    """What erasing each listener alone would remove, one row per listener with a landed page.

    erased_pages, erased_staged_rows (repeats counted), erased_stored_plays, and
    shared_plays: those that stay because another listener's pages carry them too.
    """
    carried = saved(_carried(pages))
    own = saved(carried.groupBy("play_id").agg(F.count("*").alias("listeners"), F.min("listener_id").alias("listener_id"))
                .where("listeners = 1").drop("listeners"))
    staged = staged_plays.join(own, "play_id").groupBy("listener_id").agg(F.count("*").alias("erased_staged_rows"))
    stored = stored_plays.join(own, "play_id").groupBy("listener_id").agg(F.count("*").alias("erased_stored_plays"))
    plays = carried.groupBy("listener_id").agg(F.count("*").alias("plays"))
    alone = own.groupBy("listener_id").agg(F.count("*").alias("alone"))
    effects = pages.groupBy("listener_id").agg(F.count("*").alias("erased_pages"))
    for part in (staged, stored, plays, alone):
        effects = effects.join(part, "listener_id", "left")
    return effects.fillna(0).select("listener_id", "erased_pages", "erased_staged_rows", "erased_stored_plays",
                                    (F.col("plays") - F.col("alone")).alias("shared_plays"))


def erase_listeners(leaving: DataFrame, pages: VersionedTable, staging: StagingArea, warehouse: Warehouse) -> list[str]:
    """Erase the listeners in ``leaving`` (column listener_id) and the plays that only their pages carry.

    Dimension tables and all other rows stay as they are; unknown listeners change nothing.
    The pages go last, as they tell whose the plays are, so a run that stopped part-way can
    be repeated. Erasing listeners together or one after another leaves the same tables.

    Returns the paths of replaced data folders. The tables no longer name them, but their
    files still hold the erased rows: delete them to complete the erasure. After a run that
    stopped, also delete folders that no version names.
    """
    leaving = saved(leaving.select("listener_id").where("listener_id is not null").distinct())
    going = _carried(pages.read()).join(leaving.withColumn("leaves", F.lit(True)), "listener_id", "left")
    plays = saved(going.groupBy("play_id").agg(F.count("*").alias("listeners"), F.count("leaves").alias("leaving"))
                  .where("listeners = leaving").select("play_id"))
    return [*staging.table(PLAYS.staged_name).erase(plays), *warehouse.table(PLAYS.name).erase(plays), *pages.erase(leaving)]


ERASURE_EFFECTS_SQL = f"""
WITH {ITEMS_SQL},
c AS (SELECT DISTINCT listener_id, {PLAY_ID_SQL} AS play_id FROM items WHERE {VALID_SQL}),
n AS (SELECT *, count(*) OVER (PARTITION BY play_id) AS listeners FROM c)
SELECT listener_id, count(*) AS erased_pages,
  (SELECT count(*) FROM staged_plays s JOIN n USING (play_id) WHERE n.listener_id = p.listener_id AND listeners = 1) AS erased_staged_rows,
  (SELECT count(*) FROM fct_plays f JOIN n USING (play_id) WHERE n.listener_id = p.listener_id AND listeners = 1) AS erased_stored_plays,
  (SELECT count(*) FROM n WHERE n.listener_id = p.listener_id AND listeners > 1) AS shared_plays
FROM feed_pages p GROUP BY listener_id
"""
