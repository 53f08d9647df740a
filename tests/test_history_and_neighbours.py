"""Track versions built day by day, positions in large groups, and unplayed neighbours. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from playstar.operators import similarity
from playstar.operators.ordering import numbered
from playstar.plans import models
from playstar.plans.history import TRACK_HISTORY_SQL, update_track_history
from playstar.plans.listening_reports import compute_poll_interval_check
from playstar.plans.models import compute_unplayed_neighbours
from playstar.schemas import FEED_PAGE_SCHEMA, RATIO_FEATURES, TRACKS
from playstar.sources.tables import read_table
from playstar.sources.versions import VersionedTable
from tests.compare import same
from tests.conftest import duck
from tests.feeds import item


def page(number, listener, fetched, *items):
    return {"page_id": number, "listener_id": listener, "fetched_at": fetched, "items": list(items)}


def test_history_matches_sql(spark, small_dir, tmp_path):
    history = update_track_history(spark, read_table(spark, small_dir, "feed_pages"), VersionedTable(spark, str(tmp_path / "history")))
    assert same(history.toPandas(), duck(small_dir, TRACK_HISTORY_SQL))


def test_days_added_one_at_a_time_close_versions_and_keep_closed_ones(spark, tmp_path):
    days = [dt.datetime(2022, 9, day, 10) for day in (1, 2, 3, 5)]
    popularity = [[1, 2], [2], [None], [2]]  # The last item of a day counts; a value that returns is a new version.
    feeds = [spark.createDataFrame([page(10 * i + j, 1, day, item("t1", value, "a", "2020", [], "x")) for j, value in enumerate(values)]
                                   + [page(10 * i + 9, 1, day, item("t2", 7, "a", "2020", [], "x"))], FEED_PAGE_SCHEMA)
             for i, (day, values) in enumerate(zip(days, popularity))]
    once, daily = (VersionedTable(spark, str(tmp_path / name)) for name in ("once", "daily"))
    update_track_history(spark, feeds[0].unionByName(feeds[1]).unionByName(feeds[2]).unionByName(feeds[3]), once)
    closed = set()
    for feed in feeds:
        update_track_history(spark, feed, daily)
        now = {folder for folder in daily.folders() if "/through=" not in folder}
        assert closed < now
        closed = now
    expected = [("t1", days[0].date(), days[2].date(), 2), ("t1", days[2].date(), days[3].date(), None), ("t1", days[3].date(), None, 2),
                ("t2", days[0].date(), None, 7)]
    for table in (once, daily):
        found = table.read().select("track_id", "valid_from", "valid_to", "popularity").collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    versions = daily.folders()
    update_track_history(spark, feeds[3], daily)
    assert daily.folders() == versions


def test_positions_in_groups_that_span_tasks(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 10 < 7, "busy").otherwise("quiet").alias("who"), (F.col("id") * 7919 % 3001).alias("at"))
    found = numbered(rows, "who", ["at"], "n").toPandas().sort_values("at")
    for _, group in found.groupby("who"):
        assert group["n"].tolist() == list(range(1, len(group) + 1))


def test_the_fifty_first_play_decides_how_often_to_poll(spark):
    start = dt.datetime(2022, 9, 1)

    def plays(count, seconds):
        return [item(f"t{i}", 1, "a", "2020", [], f"{(start + dt.timedelta(seconds=i * seconds)).isoformat()}.5Z") for i in range(count)]
    pages = [page(1, 1, start, *plays(50, 60)), page(2, 1, start + dt.timedelta(hours=1), *plays(60, 60)[40:]), page(3, 1, start, *plays(3, 60)),
             page(4, 2, start, *plays(50, 1)), page(5, 2, start + dt.timedelta(seconds=1, milliseconds=900)), page(6, 3, start),
             page(7, 4, start, *plays(60, 72)), page(8, 4, start + dt.timedelta(hours=1, milliseconds=1))]
    found = compute_poll_interval_check(spark.createDataFrame(pages, FEED_PAGE_SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 60, 3000, 3600, True), (2, 50, None, 1, False), (3, 0, None, None, False), (4, 60, 3600, 3600, True)]


def test_unplayed_neighbours_of_copies_and_of_listeners_who_played_nearly_all(spark, monkeypatch):
    monkeypatch.setattr(similarity, "LEAF_VECTORS", 8)
    # 60 tracks on a line; ten of them sound the same.
    values = {f"t{i:02d}": 0.1 if i < 10 else i / 100 for i in range(60)}
    tracks = spark.createDataFrame([(i, "n", 1, "track", *[v if c == "energy" else 0.5 for c in RATIO_FEATURES], 1.0, 1, 1) for i, v in values.items()],
                                   TRACKS.stored)
    played = {1: ["t03", "t00"], 2: [f"t{i:02d}" for i in range(57)], 3: ["unknown"], 4: ["t59"], 5: sorted(values)}
    pages = [page(i, i, dt.datetime(2022, 9, 1), *[item(t, 1, None, None, None, None) for t in ids]) for i, ids in played.items()]
    found = compute_unplayed_neighbours(spark.createDataFrame(pages, FEED_PAGE_SCHEMA), tracks).collect()
    expected = []
    for listener, ids in played.items():
        known = [i for i in ids if i in values]
        best = sorted((min((round(abs(values[t] - values[p]), 9), p) for p in known), t) for t in values if t not in ids) if known else []
        ranked = sorted((distance, t, p) for (distance, p), t in best)[:5]
        expected += [(listener, rank + 1, t, distance, p) for rank, (distance, t, p) in enumerate(ranked)]
    assert sorted(map(tuple, found)) == expected


def test_few_searches_for_unplayed_neighbours_go_far(spark, monkeypatch):
    # 400 made-up tracks on a line that grows denser towards its start; one listener played every second one.
    values = {f"t{i:03d}": (i / 400) ** 2 for i in range(400)}
    tracks = spark.createDataFrame([(i, "n", 1, "track", *[v if c == "energy" else 0.5 for c in RATIO_FEATURES], 1.0, 1, 1) for i, v in values.items()],
                                   TRACKS.stored)
    ids = sorted(values)[::2]
    pages = spark.createDataFrame([page(1, 1, dt.datetime(2022, 9, 1), *[item(t, 1, None, None, None, None) for t in ids])], FEED_PAGE_SCHEMA)
    offered, search = [], models.nearest_vectors

    def counted(tree, k, asking):
        offered.append(k * asking.count())
        return search(tree, k, asking)
    monkeypatch.setattr(models, "nearest_vectors", counted)
    found = compute_unplayed_neighbours(pages, tracks).collect()
    best = sorted((min((round(abs(values[t] - values[p]), 9), p) for p in ids), t) for t in values if t not in ids)
    expected = sorted((distance, t, p) for (distance, p), t in best)[:5]
    assert sorted((r["distance"], r["track_id"], r["nearest_played_id"]) for r in found) == expected
    assert sum(offered) < 4 * len(ids)
