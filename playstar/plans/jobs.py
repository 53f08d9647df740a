"""End-to-end jobs: stage a feed batch, ingest it, replay staged history, backfill features.

Jobs check every table they will write before the first write, load
dimensions before facts (so a rerun after a failure is a repair), and only
ever append unseen keys; stored rows never change.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.functions import has_album_artist
from playstar.operators import extract
from playstar.operators.features import attach_features, latest_features
from playstar.operators.incremental import absent_keys, check_columns, conform, known_keys, pick_one_per_key
from playstar.operators.unnest import is_valid_item, item_rejection, unnest_items
from playstar.plans.loading import ON_INVALID, load_table, to_warehouse_rows
from playstar.schemas import FEATURE_COLUMNS, PLAYS, SPECS, STAR_SCHEMA, TRACKS, TableSpec
from playstar.sources import fs
from playstar.sources.answers import AnswerStore
from playstar.sources.staging import StagingArea
from playstar.sources.versions import VersionedTable
from playstar.sources.warehouse import MissingTable, Warehouse
from playstar.sources.work import saved


LOG = logging.getLogger(__name__)


class InvalidItems(ValueError):
    """Feed items without a track or album, under ``on_invalid='fail'``."""


@dataclass
class StageReport:
    run_date: dt.date
    skipped_items: int
    rows: dict[str, int]  # staged table name -> rows written

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """One row per kind of record: album, artist, track and play."""
        return spark.createDataFrame(
            [(name.removeprefix("staged_").removesuffix("s"), self.run_date, count) for name, count in self.rows.items()],
            "table_name string, run_date date, row_count bigint")


def stage_feed_batch(spark: SparkSession, pages: DataFrame, answers: DataFrame, staging: StagingArea,
                     run_date: dt.date, on_invalid: str = "fail", arrival: str | None = None) -> StageReport:
    """Flatten feed pages into the four staged tables of ``run_date``.

    Items without a track or album stop the job before any write, or are
    skipped, counted and kept with the reason in the staged table
    ``rejected_items`` under ``on_invalid='null'``. A second staging of the same
    run date replaces the first, or only that of the same ``arrival`` if one is
    named; other dates are untouched.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    items = unnest_items(pages, keep=("page_id",))
    valid = items.where(is_valid_item())
    counts = items.agg(
        F.count(F.when(~is_valid_item(), F.lit(1))).alias("skipped"),
        F.count(F.when(is_valid_item(), F.lit(1))).alias("valid"),
        F.count(F.when(is_valid_item() & has_album_artist("track"), F.lit(1))).alias("artists"),
    ).first()
    if counts["skipped"] and on_invalid == "fail":
        raise InvalidItems(f"{counts['skipped']} feed items have no track or no album")
    rejected = items.where(~is_valid_item()).select("page_id", "item_index", item_rejection().alias("reason"), "played_at")
    staging.stage("rejected_items", rejected, run_date, arrival)
    # The exploded items feed four writes; keep them instead of exploding four times.
    valid = valid.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        staging.stage("staged_albums", extract.extract_albums(valid), run_date, arrival)
        staging.stage("staged_artists", extract.extract_artists(valid), run_date, arrival)
        staging.stage("staged_tracks", extract.extract_tracks(valid, answers), run_date, arrival)
        staging.stage("staged_plays", extract.extract_plays(valid), run_date, arrival)
    finally:
        valid.unpersist()
    rows = {"staged_albums": counts["valid"], "staged_artists": counts["artists"],
            "staged_tracks": counts["valid"], "staged_plays": counts["valid"]}
    return StageReport(run_date, counts["skipped"], rows)


def check_warehouse(warehouse: Warehouse, names: tuple[str, ...]) -> None:
    """Fail before any write when a target table is missing or its layout differs."""
    for name in names:
        if not warehouse.exists(name):
            raise MissingTable(f"table {warehouse.namespace}.{name} does not exist")
        warehouse.read(name)


def ingest_feed(spark: SparkSession, pages: DataFrame, answers: DataFrame, staging: StagingArea,
                warehouse: Warehouse, run_date: dt.date, on_invalid: str = "fail",
                tables: tuple[str, ...] = tuple(spec.name for spec in STAR_SCHEMA),
                arrival: str | None = None) -> DataFrame:
    """Stage the pages under ``run_date``, then append unseen keys table by table.

    Albums, artists and tracks load before plays. ``tables`` limits the run to
    some tables (in star-schema order). Rerunning with the same pages inserts
    nothing. Returns one row per table: staged_rows and inserted_rows.
    """
    targets = tuple(spec.name for spec in STAR_SCHEMA if spec.name in tables)
    check_warehouse(warehouse, targets)
    report = stage_feed_batch(spark, pages, answers, staging, run_date, on_invalid, arrival)
    LOG.info("ingest %s: staged %s, skipped %d items without track or album",
             run_date, report.rows, report.skipped_items)
    results = []
    for name in targets:
        spec = SPECS[name]
        staged = staging.read(spec.staged_name, run_date, schema=spec.staged, arrival=arrival)
        result = load_table(spark, warehouse, spec, staged, on_invalid)
        results.append((name, report.rows[spec.staged_name], result.inserted_rows))
    return spark.createDataFrame(results, "table_name string, staged_rows bigint, inserted_rows bigint")


def plan_history(spec: TableSpec, staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows a day-by-day replay of all staged dates appends, with the date each lands on.

    Replaying dates in order inserts a key once, on the earliest date it
    appears unstored, using that day's first row in the loader's order. That is
    the first row by (run_date, loader order), so the whole replay is one
    plan; keys already stored are dropped as in a load.
    """
    batch = conform(staged, spec.staged, f"staged batch for {spec.name}", required=("run_date",))
    picked = saved(pick_one_per_key(batch, spec.key, ["run_date", *spec.order_columns]))
    return absent_keys(picked, known_keys(picked, stored, spec.key, spec.null_safe_key), spec.key, spec.null_safe_key)


def _load_days(staged: dict[str, DataFrame], warehouse: Warehouse, run_dates: list[dt.date],
               new_plays: DataFrame | None = None) -> dict[tuple, int]:
    """Append what each of the days adds, oldest first, dimensions before plays; rows by (run_date, table).

    ``new_plays`` are the plays to append, one row each, if the caller has found them already.
    """
    def new(spec: TableSpec) -> DataFrame:
        if spec is PLAYS and new_plays is not None:
            return new_plays
        return plan_history(spec, staged[spec.staged_name], warehouse.read(spec.name))

    return warehouse.append_by_day({spec.name: to_warehouse_rows(spec, new(spec), ("run_date",)) for spec in STAR_SCHEMA}, run_dates)


def load_staged_history(spark: SparkSession, staged: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Replay every staged run date into the warehouse, oldest first, dimensions before plays.

    Invalid dates and times are stored as NULL. Returns one row per
    (run_date, table_name) with the rows appended for that day (zero allowed).
    """
    check_warehouse(warehouse, tuple(spec.name for spec in STAR_SCHEMA))
    run_dates = sorted({row["run_date"] for spec in STAR_SCHEMA
                        for row in staged[spec.staged_name].select("run_date").distinct().collect()})
    counts = _load_days(staged, warehouse, run_dates)
    rows = [(d, spec.name, counts.get((d, spec.name), 0)) for d in run_dates for spec in STAR_SCHEMA]
    return spark.createDataFrame(rows, "run_date date, table_name string, inserted_rows bigint")


def _dated_items(pages: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """The items of pages with the calendar date of their fetch as ``run_date``, and all those dates in order."""
    items = unnest_items(pages, keep=("page_id", "fetched_at")).withColumn("run_date", F.to_date("fetched_at"))
    return items, sorted(row[0] for row in pages.select(F.to_date("fetched_at")).distinct().collect())


def _stage_days(items: DataFrame, answers: DataFrame, staging: StagingArea, run_dates: list[dt.date]) -> dict[str, DataFrame]:
    """Stage the four tables for all dates of the items; returns the staged rows of these dates."""
    keep = ("run_date",)
    for name, rows in (("staged_albums", extract.extract_albums(items, keep)),
                       ("staged_artists", extract.extract_artists(items, keep)),
                       ("staged_tracks", extract.extract_tracks(items, answers, keep)),
                       ("staged_plays", extract.extract_plays(items, keep))):
        staging.stage_days(name, rows, run_dates)
    return {spec.staged_name: staging.read(spec.staged_name, schema=spec.staged).where(F.col("run_date").isin(run_dates))
            for spec in STAR_SCHEMA}


def ingest_feed_daily(spark: SparkSession, pages: DataFrame, answers: AnswerStore, staging: StagingArea,
                      warehouse: Warehouse) -> DataFrame:
    """Ingest landed pages day by day, by the date of their fetch, and ask the feature service for their tracks.

    Gives what one ingest per day would, oldest first, but works through a backlog
    of days in one pass: a key, and a question to the service, belongs to the first
    day that has it. Items without track or album are left out; dates and times
    that can't be converted are stored as NULL. The answers are kept before they
    are used, days take effect in order, and a rerun asks for and inserts nothing.

    Returns one row per day: run_date, staged_items, asked_tracks, answered_tracks
    (with any stored feature), and inserted_albums, _artists, _tracks and _plays.
    """
    check_warehouse(warehouse, tuple(spec.name for spec in STAR_SCHEMA))
    items, run_dates = _dated_items(pages)
    valid = items.where(is_valid_item()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first_days = saved(valid.where("track.id is not null").groupBy(F.col("track.id").alias("id"))
                           .agg(F.min("run_date").alias("run_date")))
        asked = answers.ask(first_days)
        known = answers.read()
        staged = _stage_days(valid, known, staging, run_dates)
        items_by_day = dict(valid.groupBy("run_date").count().collect())
    finally:
        valid.unpersist()
    answered = F.count(F.when(_any_feature(), 1))
    asked_by_day = {row["run_date"]: row for row in
                    first_days.join(asked, "id", "left_semi").join(latest_features(known), "id", "left")
                    .groupBy("run_date").agg(F.count("*").alias("asked"), answered.alias("answered")).collect()}
    counts = _load_days(staged, warehouse, run_dates)
    rows = []
    for day in run_dates:
        asked_then = asked_by_day.get(day)
        rows.append((day, items_by_day.get(day, 0), *((asked_then["asked"], asked_then["answered"]) if asked_then else (0, 0)),
                     *(counts.get((day, spec.name), 0) for spec in STAR_SCHEMA)))
    return spark.createDataFrame(rows, "run_date date, staged_items bigint, asked_tracks bigint, answered_tracks bigint, "
                                       "inserted_albums bigint, inserted_artists bigint, inserted_tracks bigint, inserted_plays bigint")


def ingest_with_quarantine(spark: SparkSession, pages: DataFrame, answers: AnswerStore, staging: StagingArea,
                           warehouse: Warehouse, quarantine: VersionedTable) -> DataFrame:
    """Ingest only items that pass every check, keep the others whole, and account for each item.

    An item that fails a check of ``item_rejection`` goes to the quarantine table,
    once however often the job runs, with its page, position and reason. Of the
    others, one whose play was stored before the run is a stored item, the first of
    a new play (by fetch, page and position) is inserted, and the rest repeat it.

    Returns one row per landing date: landed_date, landed_items and the items of
    each fate, which add up to it: quarantined_items, stored_items, inserted_plays
    and repeated_items.
    """
    check_warehouse(warehouse, tuple(spec.name for spec in STAR_SCHEMA))
    items, run_dates = _dated_items(pages)
    items = items.withColumn("reason", item_rejection()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = items.where("reason is not null").drop("run_date")
        if quarantine.exists():
            rejected = rejected.join(quarantine.read().select("page_id", "item_index"), ["page_id", "item_index"], "left_anti")
        quarantine.append(rejected)
        passing = items.where("reason is null")
        answers.ask(passing.select(F.col("track.id").alias("id")))
        staged = _stage_days(passing, answers.read(), staging, run_dates)
        landed = {row["run_date"]: row for row in items.groupBy("run_date").agg(
            F.count("*").alias("items"), F.count("reason").alias("quarantined")).collect()}
        # One row per play: its first item, the day of each of its items, and whether it was stored before.
        plays = extract.extract_plays(passing, ("run_date", "fetched_at", "page_id", "item_index"))
        firsts = plays.groupBy("play_id").agg(F.min_by(
            F.struct("track_id", "album_id", "artist_id", "played_at", "run_date"),
            F.struct("fetched_at", "page_id", "item_index")).alias("first"), F.collect_list("run_date").alias("days"))
        stored = known_keys(staged[PLAYS.staged_name], warehouse.read(PLAYS.name), "play_id", null_safe=False).distinct()
        fates = saved(firsts.join(stored.withColumn("stored", F.lit(True)), "play_id", "left")
                      .select("play_id", "first.*", "days", "stored"))
    finally:
        items.unpersist()
    stored_items = dict(fates.where("stored").select(F.explode("days").alias("run_date")).groupBy("run_date").count().collect())
    counts = _load_days(staged, warehouse, run_dates, fates.where("stored is null").drop("days", "stored"))
    rows = []
    for day in run_dates:
        landed_then = landed.get(day)
        all_items, rejected_items = (landed_then["items"], landed_then["quarantined"]) if landed_then else (0, 0)
        known, inserted = stored_items.get(day, 0), counts.get((day, PLAYS.name), 0)
        rows.append((day, all_items, rejected_items, known, inserted, all_items - rejected_items - known - inserted))
    return spark.createDataFrame(rows, "landed_date date, landed_items bigint, quarantined_items bigint, stored_items bigint, "
                                       "inserted_plays bigint, repeated_items bigint")


@dataclass
class BackfillReport:
    rows: int
    tracks_losing_features: int
    copy: DataFrame


def _any_feature() -> F.Column:
    return F.coalesce(*(F.col(c).cast("double") for c in FEATURE_COLUMNS)).isNotNull()


def backfill_track_features(spark: SparkSession, source: Warehouse, target: Warehouse,
                            answers: AnswerStore) -> BackfillReport:
    """Write a refreshed copy of ``dim_tracks`` into ``target``; the source is never written.

    Accepts the four-column or the fourteen-column track layout. Asks the service
    once for every stored track; a retry with the same store goes on where the first
    run stopped, and a new store refreshes all features again. The answer wins even
    when NULL. Refuses a target that is the source. Reports how many tracks that had
    any feature lose all of them (the service no longer knows them).
    """
    source_path, target_path = (fs.qualified(spark, w.table(TRACKS.name).path) for w in (source, target))
    if source_path == target_path:
        raise ValueError(f"refusing to write the refreshed copy over its source {source_path}")
    tracks = source.read(TRACKS.name, check=False)
    wide = set(tracks.columns) != {"track_id", "name", "popularity", "track_type"}
    if wide:
        check_columns(tracks, TRACKS.stored, f"{source.namespace}.{TRACKS.name}")
    answers.ask(tracks.select(F.col("track_id").alias("id")))
    had = _any_feature() if wide else F.lit(False)
    marked = tracks.select("track_id", "name", "popularity", "track_type", had.alias("had_features"))
    copy = saved(attach_features(marked, answers.read()))
    lost = copy.where(F.col("had_features") & ~_any_feature()).count()
    target.replace(TRACKS, copy.drop("had_features"))
    written = target.read(TRACKS.name)
    return BackfillReport(written.count(), lost, written)


def compact_table(warehouse: Warehouse, name: str, target_file_rows: int = 5_000_000) -> dict[str, int]:
    """Rewrite a growing table into fewer, larger files (about ``target_file_rows`` rows each)."""
    rows = warehouse.read(name).count()
    files = max(1, -(-rows // target_file_rows))
    return warehouse.compact(name, files)
