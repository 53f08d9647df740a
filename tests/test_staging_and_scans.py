"""Staging by day and arrival, pruned feed scans, and awkward feed items. All items are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from playstar.functions import hour_of, parse_played_at
from playstar.operators.clustering import kmeans
from playstar.operators.extract import extract_artists
from playstar.operators.incremental import SchemaMismatch, conform
from playstar.operators.unnest import valid_items
from playstar.plans import feed_reports, jobs
from playstar.schemas import ARTISTS, PLAYS
from playstar.sources.staging import StagingArea
from playstar.sources.warehouse import Warehouse
from tests.feeds import SMALL_FEED_ITEMS, features, item, pages

RUN = dt.date(2022, 9, 12)


@pytest.fixture
def area(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.create_star_schema()
    return warehouse, StagingArea(spark, str(tmp_path / "staging"))


def test_an_empty_restaging_empties_the_day(spark, area):
    warehouse, staging = area
    answers = features(spark, [("t1", 0.5, dt.datetime(2022, 9, 1))])
    jobs.stage_feed_batch(spark, pages(spark, [SMALL_FEED_ITEMS]), answers, staging, RUN)
    without_artists = pages(spark, [[item("t9", 1, "a9", "2001", [], "2022-09-11T08:15:30Z")]])
    report = jobs.ingest_feed(spark, without_artists, answers, staging, warehouse, RUN).collect()
    assert all(row.inserted_rows <= row.staged_rows for row in report)
    assert warehouse.read(ARTISTS.name).count() == 0
    jobs.stage_feed_batch(spark, pages(spark, [[]]), answers, staging, RUN)
    assert staging.read("staged_plays", RUN, schema=PLAYS.staged).count() == 0


def test_arrivals_of_a_day_stay_side_by_side(spark, area):
    _, staging = area
    rows = spark.createDataFrame([("r1", "A", "artist")], ARTISTS.staged)
    for arrival in ("stream-0", "stream-1", "stream-1"):
        staging.stage("staged_artists", rows, RUN, arrival)
    assert staging.read("staged_artists", RUN, schema=ARTISTS.staged).count() == 2
    assert staging.read("staged_artists", RUN, schema=ARTISTS.staged, arrival="stream-1").count() == 1
    staging.stage("staged_artists", rows, RUN)
    assert staging.read("staged_artists", RUN).collect() == [("r1", "A", "artist", RUN)]


def test_rejected_items_are_kept_with_their_reason(spark, area):
    _, staging = area
    feed = pages(spark, [[{"played_at": "2022-09-11T08:15:30Z", "track": None}, SMALL_FEED_ITEMS[0]]])
    jobs.stage_feed_batch(spark, feed, features(spark, [("t1", 0.5, dt.datetime(2022, 9, 1))]), staging, RUN, "null")
    assert [(r.page_id, r.item_index, r.reason) for r in staging.read("rejected_items").collect()] == [(1, 0, "no_track")]


@pytest.mark.parametrize("report, absent", [
    (feed_reports.scan_feed, ("track", "name")),
    (feed_reports.parse_play_times, ("name", "popularity", "artists")),
    (feed_reports.late_plays, ("name", "popularity", "artists")),
    (feed_reports.extract_plays_report, ("name", "popularity", "release_date")),
    (feed_reports.normalize_release_dates, ("played_at", "name", "artists")),
])
def test_scans_read_only_the_item_fields_a_report_uses(spark, small_dir, report, absent):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    schema = plan.split("ReadSchema: ")[1].splitlines()[0]
    assert "items:array<struct<" in schema
    assert not [name for name in absent if f"{name}:" in schema]


def test_pages_that_differ_in_any_field_are_no_copies(spark):
    kind = ("page_id long, listener_id long, fetched_at timestamp_ntz, items array<struct<played_at: string, track: "
            "struct<id: string, duration_ms: long, artists: array<struct<id: string>>>>>")
    at = dt.datetime(2022, 9, 12)

    def page(number, duration, artists, listener=1):
        return number, listener, at, [("2022-09-11T08:15:30Z", ("t1", duration, artists))]

    rows = [page(1, 5, [("r1",)]), page(2, 6, [("r1",)]), page(3, 5, [("r2",)]), page(4, 5, [(None,)]), page(5, 5, [None]),
            page(6, 5, [("r1",)]), page(7, 5, None, None), page(8, 5, None, None), (9, 1, None, None), (10, 1, None, None)]
    found = feed_reports.compute_duplicate_pages(spark.createDataFrame(rows, kind)).collect()
    assert sorted(map(tuple, found)) == [(6, 1), (8, 7), (10, 9)]


def test_a_null_first_artist_gives_a_row_of_nulls(spark):
    entry = item("t1", 1, "a1", "2020", ["r1"], "2022-09-11T08:15:30Z")
    entry["track"]["album"]["artists"] = [None]
    assert extract_artists(valid_items(pages(spark, [[entry]]), keep=())).collect() == [(None, None, None)]


def test_a_required_column_must_be_there(spark):
    rows = spark.createDataFrame([], ARTISTS.staged)
    with pytest.raises(SchemaMismatch, match="run_date"):
        conform(rows, ARTISTS.staged, "staged", required=("run_date",))


def test_times_need_a_real_year_and_no_zone(spark):
    rows = spark.createDataFrame([("0000-01-01T00:00:00Z",), ("2022-03-13T02:30:00Z",)], "t string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        hours = [r[0] for r in rows.select(hour_of(parse_played_at("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == [None, dt.datetime(2022, 3, 13, 2)]


def test_kmeans_of_no_points_is_empty(spark):
    assert kmeans(spark.createDataFrame([], "id string, x double"), "id", ["x"], k=3).count() == 0
