"""Erasing listeners, their own warehouses and the release of quarantined items. All items are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playstar.operators import extract
from playstar.operators.features import answers_as_service
from playstar.operators.unnest import valid_items
from playstar.plans import jobs
from playstar.plans.erasure import ERASURE_EFFECTS_SQL, erase_listeners, erasure_effects
from playstar.plans.listener_warehouses import LISTENER_WAREHOUSES_SQL, ListenerWarehouses, load_listener_warehouses
from playstar.plans.quarantine import release_quarantine, utc_time
from playstar.schemas import ALBUMS, PLAYS, STAR_SCHEMA, TRACKS
from playstar.sources.answers import AnswerStore
from playstar.sources.staging import StagingArea
from playstar.sources.tables import read_table
from playstar.sources.versions import VersionedTable
from playstar.sources.warehouse import Warehouse
from tests.compare import same
from tests.conftest import duck
from tests.feeds import FETCHED, SMALL_FEED_ITEMS, features, item, pages
from tests.test_versions import interrupted_after


class Places:
    """Three listeners' pages, staged over two days and stored. The second listener shares a play with the first."""

    def __init__(self, spark, root):
        self.pages, self.staging = VersionedTable(spark, f"{root}/pages"), StagingArea(spark, f"{root}/staging")
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.warehouse.create_star_schema()
        for listener, items in ((1, SMALL_FEED_ITEMS[:3]), (2, SMALL_FEED_ITEMS[2:4]), (3, SMALL_FEED_ITEMS[4:])):
            landed = pages(spark, [items, []], listener=listener)
            self.pages.append(landed)
            plays = extract.extract_plays(valid_items(landed))
            self.staging.stage("staged_plays", plays, dt.date(2022, 9, 10 + listener))
            self.warehouse.append(PLAYS, plays.distinct().join(self.warehouse.read("fct_plays"), "play_id", "left_anti"))

    def erase(self, spark, *listeners):
        return erase_listeners(spark.createDataFrame([(i,) for i in listeners], "listener_id long"), self.pages, self.staging, self.warehouse)

    def rows(self):
        tables = (self.pages.read(), self.staging.read("staged_plays"), self.warehouse.read("fct_plays"))
        return [sorted(map(str, table.collect())) for table in tables]


def test_effects_of_an_erasure_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        got = erasure_effects(*(read_table(spark, folder, name) for name in ("feed_pages", "staged_plays", "fct_plays")))
        assert same(got.toPandas(), duck(folder, ERASURE_EFFECTS_SQL))


def test_an_erasure_keeps_what_others_played(spark, tmp_path):
    places = Places(spark, tmp_path)
    before = places.rows()
    assert places.erase(spark, 77) == [] and places.rows() == before
    left_over = places.erase(spark, 1)
    pages_left, staged, stored = places.rows()
    assert [len(pages_left), len(staged), len(stored)] == [4, 4, 3]  # the shared play stays, in both stagings of it
    assert left_over and not any(path.endswith(tuple(places.pages.folders())) for path in left_over)
    assert places.staging.read("staged_plays", dt.date(2022, 9, 11)).count() == 1


def test_listeners_can_be_erased_together_or_in_turn(spark, tmp_path):
    together, in_turn = Places(spark, tmp_path / "a"), Places(spark, tmp_path / "b")
    together.erase(spark, 1, 2)
    in_turn.erase(spark, 2)
    in_turn.erase(spark, 1)
    assert together.rows() == in_turn.rows()
    assert [len(rows) for rows in together.rows()] == [2, 1, 1]


def test_a_stopped_erasure_can_be_repeated(spark, tmp_path, monkeypatch):
    whole = Places(spark, tmp_path / "whole")
    whole.erase(spark, 1)
    for step in range(3):
        places = Places(spark, tmp_path / f"{step}")
        with interrupted_after(monkeypatch, step), pytest.raises(KeyboardInterrupt):
            places.erase(spark, 1)
        places.erase(spark, 1)
        assert places.rows() == whole.rows()


def test_listener_warehouses_match_sql(spark, small_dir, odd_dir, tmp_path):
    for folder in (small_dir, odd_dir):
        warehouses = ListenerWarehouses(spark, f"{tmp_path}/{len(folder)}")
        landed, answers = read_table(spark, folder, "feed_pages"), read_table(spark, folder, "audio_features")
        assert same(load_listener_warehouses(landed, answers, warehouses).toPandas(), duck(folder, LISTENER_WAREHOUSES_SQL))


def test_each_listener_has_a_warehouse_of_their_own(spark, tmp_path):
    answers = features(spark, [("t1", 0.5, FETCHED)])
    items = [*SMALL_FEED_ITEMS, item(None, 1, None, None, None, "x"), item("t4", 1, None, None, [], "x"), item("t5", 1, "a9", "?", [], "no time")]
    first, second = pages(spark, [items]), pages(spark, [items[:1], []], listener=2)
    landed = first.union(second)
    at_once, in_turn = (ListenerWarehouses(spark, f"{tmp_path}/{name}") for name in ("once", "turn"))
    for _ in range(2):  # the second load changes nothing
        counts = sorted(map(tuple, load_listener_warehouses(landed, answers, at_once).collect()))
        assert counts == [(1, 6, 4, 2, 4, 5), (2, 1, 1, 1, 1, 1)]
    load_listener_warehouses(second, answers, in_turn)
    load_listener_warehouses(first, answers, in_turn)
    for spec in STAR_SCHEMA:
        for listener in (1, 2):
            assert sorted(at_once.read(spec, listener).collect(), key=str) == sorted(in_turn.read(spec, listener).collect(), key=str)
    assert at_once.read(TRACKS, 2).first().energy == 0.5
    assert at_once.read(ALBUMS, 1).where("album_id = 'a9'").first().release_date is None


@pytest.mark.parametrize("text,expected", [
    ("2026-06-01T10:00:00+02:00", dt.datetime(2026, 6, 1, 8)), ("2026-05-31T22:15:00.250-05:30", dt.datetime(2026, 6, 1, 3, 45, 0, 250000)),
    ("2026-06-01T10:00:00Z", dt.datetime(2026, 6, 1, 10)), ("2026-06-01T10:00:00+15:00", None), ("2026-06-01T10:00:00+02:60", None),
    ("2026-02-30T10:00:00+02:00", None), ("2026-06-01T10:00:00Z+02:00", None), ("2026-06-01T10:00:00", None), ("", None), (None, None)])
def test_times_with_an_offset(spark, text, expected):
    assert spark.createDataFrame([(text,)], "t string").select(utc_time(F.col("t"))).first()[0] == expected


def test_released_items_leave_the_quarantine(spark, tmp_path):
    items = [item("t1", 1, "a1", "2020", ["r1"], "2026-06-01T10:00:00Z"), item("t2", 1, "a2", "2019-13", ["r2"], "2026-06-01T11:00:00Z"),
             item("t3", 1, "a3", "-", ["r3"], "2026-06-01T10:00:00+02:00"), item("t4", 1, "a4", "2020", ["r4"], "yesterday"),
             item("t5", 1, None, None, None, "2026-06-01T10:00:00Z"), item("t1", 1, "a5", None, ["r1"], "2026-06-01T10:00:00Z")]
    answers, warehouse = features(spark, [("t2", 0.5, FETCHED)]), Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.create_star_schema()
    quarantine = VersionedTable(spark, f"{tmp_path}/quarantine")
    jobs.ingest_with_quarantine(spark, pages(spark, [items]), AnswerStore(spark, f"{tmp_path}/answers", answers_as_service(answers)),
                                StagingArea(spark, f"{tmp_path}/staging"), warehouse, quarantine)
    kept = [row for row in quarantine.read().collect() if row.item_index in (3, 4)]
    released = release_quarantine(spark, quarantine, answers, warehouse).collect()
    assert sorted((r.track_id, r.played_at, r.reason) for r in released) == [
        ("t2", dt.datetime(2026, 6, 1, 11), "bad_release_date"), ("t3", dt.datetime(2026, 6, 1, 8), "bad_played_at")]
    assert sorted(quarantine.read().collect(), key=str) == sorted(kept, key=str)
    assert warehouse.read("fct_plays").count() == 3 and warehouse.read("dim_albums").count() == 4
    assert release_quarantine(spark, quarantine, answers, warehouse).count() == 0
