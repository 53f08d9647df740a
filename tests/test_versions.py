"""Versioned tables: a crash at any step, readers during a change, and two writers at once."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager

import pytest

from playstar.schemas import ARTISTS
from playstar.sources import fs
from playstar.sources.staging import StagingArea
from playstar.sources.versions import ConcurrentChange, VersionedTable
from playstar.sources.warehouse import Warehouse

DAY = dt.date(2022, 9, 12)


@contextmanager
def interrupted_after(monkeypatch, publications: int):
    """Stops the process, as far as the code can tell, when it publishes one version more than these."""
    publish, done = fs.publish_text, []

    def stop_or_publish(*args):
        if len(done) == publications:
            raise KeyboardInterrupt
        done.append(args)
        return publish(*args)

    with monkeypatch.context() as patch:
        patch.setattr(fs, "publish_text", stop_or_publish)
        yield


def artists(spark, *ids: str):
    return spark.createDataFrame([(i, f"Artist {i}", "artist") for i in ids], ARTISTS.stored)


def ids(table) -> list[str]:
    return sorted(row.artist_id for row in table.collect())


@pytest.fixture
def warehouse(spark, tmp_path):
    found = Warehouse(spark, str(tmp_path / "warehouse"))
    found.replace(ARTISTS, artists(spark, "a", "b").repartition(2))
    return found


@pytest.mark.parametrize("change", [
    lambda warehouse, rows: warehouse.replace(ARTISTS, rows),
    lambda warehouse, rows: warehouse.append(ARTISTS, rows),
    lambda warehouse, rows: warehouse.compact(ARTISTS.name, 1),
])
def test_an_interrupted_change_leaves_the_old_table(spark, warehouse, monkeypatch, change):
    with interrupted_after(monkeypatch, 0), pytest.raises(KeyboardInterrupt):
        change(warehouse, artists(spark, "c"))
    assert ids(warehouse.read(ARTISTS.name)) == ["a", "b"]
    change(warehouse, artists(spark, "c"))
    assert "c" in ids(warehouse.read(ARTISTS.name)) or warehouse.table(ARTISTS.name).file_count() == 1


def test_a_reader_keeps_the_version_it_began_with(spark, warehouse):
    before = warehouse.read(ARTISTS.name)
    warehouse.replace(ARTISTS, warehouse.read(ARTISTS.name).where("artist_id = 'a'"))
    warehouse.compact(ARTISTS.name, 1)
    assert ids(before) == ["a", "b"] and ids(warehouse.read(ARTISTS.name)) == ["a"]


def test_rows_appended_during_a_compaction_stay(spark, warehouse, monkeypatch):
    publish = fs.publish_text

    def append_first(*args):
        monkeypatch.setattr(fs, "publish_text", publish)
        warehouse.append(ARTISTS, artists(spark, "late"))
        return publish(*args)

    monkeypatch.setattr(fs, "publish_text", append_first)
    warehouse.compact(ARTISTS.name, 1)
    assert ids(warehouse.read(ARTISTS.name)) == ["a", "b", "late"]


def test_a_compaction_of_rows_that_were_replaced_meanwhile_fails(spark, warehouse):
    table = warehouse.table(ARTISTS.name)
    old = table.folders()
    new = table.write(table.read(old))
    table.replace(artists(spark, "new"))
    with pytest.raises(ConcurrentChange):
        table.rewrite(old, new)
    assert ids(table.read()) == ["new"]


def test_a_failed_restaging_leaves_the_earlier_day_readable(spark, tmp_path, monkeypatch):
    staging = StagingArea(spark, str(tmp_path / "staging"))
    staging.stage("staged_artists", artists(spark, "a"), DAY)
    failing = spark.range(1).selectExpr("raise_error('the feed broke off') as artist_id", "'n' as name", "'artist' as artist_type")
    with pytest.raises(Exception, match="broke off"):
        staging.stage("staged_artists", failing.selectExpr("cast(artist_id as string)", "name", "artist_type"), DAY)
    with interrupted_after(monkeypatch, 0), pytest.raises(KeyboardInterrupt):
        staging.stage("staged_artists", artists(spark, "b"), DAY)
    assert ids(staging.read("staged_artists", DAY)) == ["a"]


def test_a_table_without_data_folders_is_empty(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "none"))
    assert not table.exists() and table.read(schema=ARTISTS.stored).count() == 0
