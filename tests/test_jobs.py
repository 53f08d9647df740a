"""End-to-end jobs on a small hand-built feed."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from playstar.operators.features import answers_as_service
from playstar.plans import jobs
from playstar.schemas import ALBUMS, ARTISTS, PLAYS, TRACKS
from playstar.sources.answers import AnswerStore
from playstar.sources.staging import StagingArea
from playstar.sources.warehouse import Warehouse
from tests.feeds import SMALL_FEED_ITEMS, SMALL_FEED_PLAY_IDS, features, item, pages

RUN = dt.date(2022, 9, 12)
AT = dt.datetime(2022, 9, 1)


@pytest.fixture
def area(spark, tmp_path):
    root = str(tmp_path / f"run-{uuid.uuid4().hex[:8]}")
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.create_star_schema()
    return wh, StagingArea(spark, f"{root}/staging")


def answers(spark):
    return features(spark, [("t1", 0.5, AT), ("t2", 0.25, AT)])


def test_small_feed_ingest_and_replay(spark, area):
    wh, staging = area
    feed = pages(spark, [SMALL_FEED_ITEMS])
    report = {r.table_name: (r.staged_rows, r.inserted_rows)
              for r in jobs.ingest_feed(spark, feed, answers(spark), staging, wh, RUN).collect()}
    assert report == {"dim_albums": (5, 3), "dim_artists": (5, 2), "dim_tracks": (5, 3), "fct_plays": (5, 4)}
    assert {r.play_id for r in wh.read(PLAYS.name).collect()} == SMALL_FEED_PLAY_IDS
    tracks = {r.track_id: r for r in wh.read(TRACKS.name).collect()}
    assert tracks["t1"].popularity == 50 and tracks["t3"].danceability is None and tracks["t2"].energy == 0.25
    assert {r.artist_id for r in wh.read(ARTISTS.name).collect()} == {"r1", "r2"}
    assert {r.album_id: r.release_date for r in wh.read(ALBUMS.name).collect()}["a2"] == dt.date(2000, 1, 1)
    again = jobs.ingest_feed(spark, feed, answers(spark), staging, wh, RUN).collect()
    assert all(r.inserted_rows == 0 for r in again)


def test_empty_artist_list_gives_null_artist(spark, area):
    wh, staging = area
    feed = pages(spark, [[item("t9", 1, "a9", "2001", [], "2022-09-11T08:15:30Z")], []])
    jobs.ingest_feed(spark, feed, answers(spark), staging, wh, RUN)
    assert wh.read(PLAYS.name).first()["artist_id"] is None
    assert wh.read(ARTISTS.name).count() == 0


def test_item_without_track_fails_or_is_skipped(spark, area):
    wh, staging = area
    bad = {"played_at": "2022-09-11T08:15:30Z", "track": None}
    feed = pages(spark, [SMALL_FEED_ITEMS[:1] + [bad]])
    with pytest.raises(jobs.InvalidItems):
        jobs.ingest_feed(spark, feed, answers(spark), staging, wh, RUN)
    assert wh.read(PLAYS.name).count() == 0
    report = jobs.stage_feed_batch(spark, feed, answers(spark), staging, RUN, on_invalid="null")
    assert report.skipped_items == 1 and report.rows["staged_plays"] == 1


def test_restaging_a_date_replaces_only_that_date(spark, area):
    _, staging = area
    feed = pages(spark, [SMALL_FEED_ITEMS])
    jobs.stage_feed_batch(spark, feed, answers(spark), staging, RUN)
    jobs.stage_feed_batch(spark, feed, answers(spark), staging, RUN - dt.timedelta(days=1))
    jobs.stage_feed_batch(spark, pages(spark, [SMALL_FEED_ITEMS[3:]]), answers(spark), staging, RUN)
    counts = {r.run_date: r["count"] for r in staging.read("staged_plays").groupBy("run_date").count().collect()}
    assert counts == {RUN: 2, RUN - dt.timedelta(days=1): 5}


def test_backfill_refreshes_copy_only(spark, area):
    wh, _ = area
    stored = spark.createDataFrame(
        [("t1", "T1", 1, "track", 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, 100.0, 1, 1000),
         ("t2", "T2", 2, "track") + (None,) * 10], TRACKS.stored)
    wh.append(TRACKS, stored)
    refetched = features(spark, [("t1", 0.1, AT), ("t1", None, AT + dt.timedelta(days=1)), ("t2", 0.2, AT)])
    target = Warehouse(spark, wh.root, namespace="development")
    store = AnswerStore(spark, f"{wh.root}/answers", answers_as_service(refetched))
    report = jobs.backfill_track_features(spark, wh, target, store)
    copy = {r.track_id: r for r in report.copy.collect()}
    assert copy["t1"].energy is None and copy["t2"].energy == 0.2 and report.tracks_losing_features == 1
    assert wh.read(TRACKS.name).where("track_id = 't1'").first()["energy"] == 0.5
    with pytest.raises(ValueError):
        jobs.backfill_track_features(spark, wh, wh, store)
    assert wh.read(TRACKS.name).count() == 2


def test_backfill_accepts_narrow_table_and_keeps_row_count(spark, tmp_path):
    source = Warehouse(spark, str(tmp_path / "narrow"))
    narrow = spark.createDataFrame([("t1", "A", 1, "track"), ("t1", "A", 1, "track"), (None, "B", 2, "track")],
                                   "track_id string, name string, popularity bigint, track_type string")
    source.table(TRACKS.name).replace(narrow)
    target = Warehouse(spark, str(tmp_path / "narrow"), namespace="development")
    store = AnswerStore(spark, str(tmp_path / "answers"), answers_as_service(answers(spark)))
    report = jobs.backfill_track_features(spark, source, target, store)
    assert report.rows == 3 and report.copy.columns == TRACKS.columns


def test_staged_history_inserts_each_key_on_its_first_day(spark, area):
    wh, staging = area
    day1, day2 = RUN - dt.timedelta(days=1), RUN
    jobs.stage_feed_batch(spark, pages(spark, [SMALL_FEED_ITEMS[:2]]), answers(spark), staging, day1)
    jobs.stage_feed_batch(spark, pages(spark, [SMALL_FEED_ITEMS]), answers(spark), staging, day2)
    staged = {name: staging.read(name) for name in
              ("staged_albums", "staged_artists", "staged_tracks", "staged_plays")}
    out = {(r.run_date, r.table_name): r.inserted_rows
           for r in jobs.load_staged_history(spark, staged, wh).collect()}
    assert out[(day1, "fct_plays")] == 1 and out[(day2, "fct_plays")] == 3
    assert out[(day1, "dim_tracks")] == 1 and out[(day2, "dim_tracks")] == 2
    again = jobs.load_staged_history(spark, staged, wh).collect()
    assert all(r.inserted_rows == 0 for r in again)


def test_rerun_after_partial_ingest_matches_clean_run(spark, area, tmp_path):
    wh, staging = area
    feed = pages(spark, [SMALL_FEED_ITEMS])
    jobs.ingest_feed(spark, feed, answers(spark), staging, wh, RUN, tables=("dim_albums", "dim_artists"))
    jobs.ingest_feed(spark, feed, answers(spark), staging, wh, RUN)
    counts = {name: wh.read(name).count() for name in ("dim_albums", "dim_artists", "dim_tracks", "fct_plays")}
    assert counts == {"dim_albums": 3, "dim_artists": 2, "dim_tracks": 3, "fct_plays": 4}


def test_compaction_keeps_rows_and_reduces_files(spark, area):
    wh, _ = area
    rows = spark.range(200).select(F.md5(F.col("id").cast("string")).alias("play_id"),
                                   F.lit("t").alias("track_id"), F.lit(None).cast("string").alias("album_id"),
                                   F.lit(None).cast("string").alias("artist_id"),
                                   F.lit(dt.datetime(2022, 9, 11, 8, 15, 30, 123456)).cast("timestamp_ntz")
                                   .alias("played_at"))
    wh.append(PLAYS, rows.repartition(12))
    before = sorted(wh.read(PLAYS.name).collect())
    stats = jobs.compact_table(wh, PLAYS.name)
    assert stats["files_after"] == 1 and stats["files_before"] > 1
    assert sorted(wh.read(PLAYS.name).collect()) == before
