"""Incremental loads: insert-if-absent semantics, edge cases and failure modes."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from playstar.operators.incremental import SchemaMismatch, pick_one_per_key
from playstar.plans import loading
from playstar.schemas import ALBUMS, ARTISTS, PLAYS, STAR_SCHEMA, TRACKS
from playstar.sources.warehouse import MissingTable, Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / f"wh-{uuid.uuid4().hex[:8]}"))
    wh.create_star_schema()
    return wh


def staged_artists(spark, rows):
    return spark.createDataFrame([(*r, dt.date(2022, 9, 11)) for r in rows],
                                 "artist_id string, name string, artist_type string, run_date date")


def test_null_key_is_stored_once(spark, warehouse):
    batch = staged_artists(spark, [(None, "B", "artist"), (None, "A", "artist"), ("r1", "X", "artist")])
    first = loading.load_artists(spark, warehouse, batch)
    assert first.inserted_rows == 2
    assert loading.load_artists(spark, warehouse, batch).inserted_rows == 0
    stored = warehouse.read(ARTISTS.name).orderBy("artist_id").collect()
    assert [(r.artist_id, r.name) for r in stored] == [(None, "A"), ("r1", "X")]


def test_stored_row_never_updated(spark, warehouse):
    tracks = spark.createDataFrame([("t1", "Old", 40, "track") + (None,) * 10], TRACKS.stored)
    warehouse.append(TRACKS, tracks)
    staged_schema = ", ".join(f"{c} {'string' if c in ('track_id', 'name', 'track_type') else 'double'}"
                              for c in TRACKS.columns) + ", run_date date"
    staged = spark.createDataFrame([("t1", "New", 50.0, "track") + (None,) * 10 + (dt.date(2022, 9, 11),)],
                                   staged_schema)
    assert loading.load_tracks(spark, warehouse, staged).inserted_rows == 0
    assert warehouse.read(TRACKS.name).first()["popularity"] == 40


def test_one_deterministic_row_per_key_nulls_last(spark):
    df = spark.createDataFrame([("k", None, "b"), ("k", "z", None), ("k", "z", "a"), ("j", None, None)],
                               "key string, x string, y string")
    got = {r.key: (r.x, r.y) for r in pick_one_per_key(df, "key", ["x", "y"]).collect()}
    assert got == {"k": ("z", "a"), "j": (None, None)}


def test_invalid_date_fails_only_on_new_keys(spark, warehouse):
    warehouse.append(ALBUMS, spark.createDataFrame([("a1", "A", dt.date(2000, 1, 1), "album")], ALBUMS.stored))
    staged = spark.createDataFrame([("a1", "A", "2021-02-30", "album", dt.date(2022, 9, 11))],
                                   "album_id string, name string, release_date string, album_type string, run_date date")
    assert loading.load_albums(spark, warehouse, staged).inserted_rows == 0
    bad_new = staged.withColumn("album_id", F.lit("a2"))
    with pytest.raises(loading.InvalidValues):
        loading.load_albums(spark, warehouse, bad_new)
    assert warehouse.read(ALBUMS.name).count() == 1
    result = loading.load_albums(spark, warehouse, bad_new, on_invalid="null")
    assert result.inserted_rows == 1
    assert result.inserted.first()["release_date"] is None


def test_column_mismatch_fails_before_any_write(spark, warehouse):
    staged = spark.createDataFrame([("p", "t", "a", "r", "2022-09-11T08:15:30Z", "extra", dt.date(2022, 9, 11))],
                                   "play_id string, track_id string, album_id string, artist_id string, "
                                   "played_at string, extra string, run_date date")
    with pytest.raises(SchemaMismatch):
        loading.load_plays(spark, warehouse, staged)
    with pytest.raises(SchemaMismatch):
        loading.load_plays(spark, warehouse, staged.drop("extra", "artist_id"))
    assert warehouse.read(PLAYS.name).count() == 0


def test_append_to_missing_table_fails(spark, tmp_path):
    empty = Warehouse(spark, str(tmp_path / "none"))
    staged = staged_artists(spark, [("r1", "X", "artist")])
    with pytest.raises(MissingTable):
        loading.load_artists(spark, empty, staged)
    assert not empty.exists(ARTISTS.name)


def test_star_schema_layouts(spark, warehouse):
    for spec in STAR_SCHEMA:
        assert warehouse.read(spec.name).schema.fieldNames() == spec.columns


def test_anti_join_reads_only_the_key(spark, warehouse):
    staged = staged_artists(spark, [("r1", "X", "artist")])
    plan = loading.plan_load(ARTISTS, staged, warehouse.read(ARTISTS.name))
    scans = [line for line in plan._jdf.queryExecution().executedPlan().toString().split("\n")
             if "FileScan parquet" in line]
    assert scans and all("ReadSchema: struct<artist_id:string>" in line for line in scans)
