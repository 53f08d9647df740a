"""Ingests by day that ask the feature service themselves, and ingests with a quarantine. All items are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from playstar.operators.features import answers_as_service, batched_service
from playstar.plans import jobs
from playstar.schemas import FEATURE_SCHEMA, STAR_SCHEMA
from playstar.sources.answers import AnswerStore, Unanswered
from playstar.sources.staging import StagingArea
from playstar.sources.versions import VersionedTable
from playstar.sources.warehouse import Warehouse
from tests.feeds import SMALL_FEED_ITEMS, features, item, pages
from tests.test_versions import interrupted_after

DAYS = [dt.datetime(2022, 9, 12, 10), dt.datetime(2022, 9, 13, 10), dt.datetime(2022, 9, 14, 10)]


def landed(spark):
    """Three days of pages; the last one brings nothing new but an empty page and a repeat."""
    first = pages(spark, [SMALL_FEED_ITEMS[:3]], fetched=DAYS[0])
    second = pages(spark, [SMALL_FEED_ITEMS[2:], [{"played_at": None, "track": None}]], fetched=DAYS[1])
    third = pages(spark, [SMALL_FEED_ITEMS[:1], []], fetched=DAYS[2])
    return [day.withColumn("page_id", day.page_id + 10 * i) for i, day in enumerate((first, second, third))]


class Places:
    def __init__(self, spark, root, service):
        self.warehouse, self.staging = Warehouse(spark, f"{root}/warehouse"), StagingArea(spark, f"{root}/staging")
        self.warehouse.create_star_schema()
        self.answers = AnswerStore(spark, f"{root}/answers", service)

    def ingest(self, spark, feed):
        return sorted(map(tuple, jobs.ingest_feed_daily(spark, feed, self.answers, self.staging, self.warehouse).collect()))

    def rows(self):
        return {spec.name: sorted(self.warehouse.read(spec.name).collect(), key=str) for spec in STAR_SCHEMA}


def recording_service(log: str, broken: str | None = None):
    """A service that knows every id but t3, writes down each question, and fails once for the id ``broken``."""
    fields = FEATURE_SCHEMA.fieldNames()[1:]

    def fetch(ids):
        import os
        if broken in ids and not os.path.exists(f"{log}.failed"):
            open(f"{log}.failed", "w").close()
            raise ConnectionError("the service hung up")
        with open(log, "a") as out:
            out.writelines(f"{i}\n" for i in ids)
        known = [i for i in ids if i != "t3"]
        return pd.DataFrame({"id": known, **{c: [5 if c in ("key", "duration_ms") else 0.5] * len(known) for c in fields}})
    return batched_service(fetch, batch_size=1)


def test_one_pass_equals_one_ingest_per_day(spark, tmp_path):
    service = answers_as_service(features(spark, [("t1", 0.5, DAYS[0]), ("t2", None, DAYS[0])]))
    days = landed(spark)
    at_once, daily = (Places(spark, tmp_path / name, service) for name in ("once", "daily"))
    backlog = days[2].unionByName(days[0]).unionByName(days[1])
    report = at_once.ingest(spark, backlog)
    assert report == [(DAYS[0].date(), 3, 1, 1, 1, 1, 1, 2), (DAYS[1].date(), 3, 2, 0, 2, 1, 2, 2), (DAYS[2].date(), 1, 0, 0, 0, 0, 0, 0)]
    assert [row for day in days for row in daily.ingest(spark, day)] == report
    assert at_once.rows() == daily.rows()
    again = at_once.ingest(spark, backlog)
    assert [row[:2] for row in again] == [row[:2] for row in report] and all(set(row[2:]) == {0} for row in again)
    assert at_once.staging.read("staged_plays").count() == 7


def test_no_track_is_asked_for_twice_even_after_a_failure(spark, tmp_path):
    log = str(tmp_path / "questions")
    places = Places(spark, tmp_path, recording_service(log, broken="t2"))
    feed = landed(spark)[1]
    with pytest.raises(Unanswered, match="failed for 1 ids"):
        places.ingest(spark, feed)
    assert places.warehouse.read("dim_tracks").count() == 0
    assert {row.id for row in places.answers.read().collect()} == {"t1", "t3"}
    places.ingest(spark, feed)
    places.ingest(spark, feed)
    assert Counter(open(log).read().split()) == {"t1": 1, "t2": 1, "t3": 1}
    tracks = {row.track_id: row.energy for row in places.warehouse.read("dim_tracks").collect()}
    assert tracks == {"t1": 0.5, "t2": 0.5, "t3": None}


def test_an_interrupted_load_leaves_whole_days(spark, tmp_path, monkeypatch):
    places = Places(spark, tmp_path, answers_as_service(features(spark, [])))
    feed = landed(spark)[0].unionByName(landed(spark)[1])
    staged_tables, tables_of_a_day = 4, 4
    with interrupted_after(monkeypatch, staged_tables + tables_of_a_day), pytest.raises(KeyboardInterrupt):
        places.ingest(spark, feed)
    assert {name: len(rows) for name, rows in places.rows().items()} == {"dim_albums": 1, "dim_artists": 1, "dim_tracks": 1, "fct_plays": 2}
    places.ingest(spark, feed)
    assert {name: len(rows) for name, rows in places.rows().items()} == {"dim_albums": 3, "dim_artists": 2, "dim_tracks": 3, "fct_plays": 4}


def test_plays_are_saved_once_while_items_are_accounted_for(spark, tmp_path, monkeypatch):
    places, saved_plays = Places(spark, tmp_path, answers_as_service(features(spark, []))), []

    def counted(table, saved=jobs.saved):
        saved_plays.extend([table.columns] * ("play_id" in table.columns))
        return saved(table)
    monkeypatch.setattr(jobs, "saved", counted)
    jobs.ingest_with_quarantine(spark, landed(spark)[0], places.answers, places.staging, places.warehouse,
                                VersionedTable(spark, str(tmp_path / "quarantine")))
    assert len(saved_plays) == 1


def test_every_item_has_one_fate(spark, tmp_path):
    places = Places(spark, tmp_path, answers_as_service(features(spark, [])))
    bad_time = item("t7", 1, "a7", "2020", ["r1"], "yesterday")
    bad_date = item("t8", 1, "a8", "soon", ["r1"], "2022-09-11T08:15:30Z")
    days = landed(spark)
    spoiled = pages(spark, [[bad_time, bad_date]], fetched=DAYS[0]).withColumn("page_id", F.col("page_id") + 50)
    feed = days[0].unionByName(days[1]).unionByName(days[2]).unionByName(spoiled)
    quarantine = VersionedTable(spark, str(tmp_path / "quarantine"))

    def run():
        return sorted(map(tuple, jobs.ingest_with_quarantine(spark, feed, places.answers, places.staging, places.warehouse,
                                                             quarantine).collect()))
    assert run() == [(DAYS[0].date(), 5, 2, 0, 2, 1), (DAYS[1].date(), 4, 1, 0, 2, 1), (DAYS[2].date(), 1, 0, 0, 0, 1)]
    assert {row.track_id for row in places.warehouse.read("dim_tracks").collect()} == {"t1", "t2", "t3"}
    kept = sorted((row.page_id, row.item_index, row.reason, row.played_at) for row in quarantine.read().collect())
    assert kept == [(12, 0, "no_track", None), (51, 0, "bad_played_at", "yesterday"), (51, 1, "bad_release_date", "2022-09-11T08:15:30Z")]
    assert run() == [(DAYS[0].date(), 5, 2, 3, 0, 0), (DAYS[1].date(), 4, 1, 3, 0, 0), (DAYS[2].date(), 1, 0, 1, 0, 0)]
    assert quarantine.read().count() == 3
    assert quarantine.read().where("page_id = 51 and item_index = 0").first().track.album.id == "a7"
