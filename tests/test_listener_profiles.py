"""Listener recaps, skips, sound drift and the wide export, against SQL and by hand. Listening data is made up for the tests."""

from __future__ import annotations

import pytest

from playstar.plans import exports, listener_profiles
from playstar.sources.tables import read_table
from playstar.sources.versions import VersionedTable
from tests.compare import same
from tests.conftest import duck
from tests.feeds import item, pages

CASES = [
    (listener_profiles.listener_monthly_recap, listener_profiles.LISTENER_MONTHLY_RECAP_SQL),
    (listener_profiles.track_skip_rate, listener_profiles.TRACK_SKIP_RATE_SQL),
    (listener_profiles.listener_sound_drift, listener_profiles.LISTENER_SOUND_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[query.__name__ for query, _ in CASES])
def test_reports_match_sql(spark, small_dir, odd_dir, query, sql):
    for folder in (small_dir, odd_dir):
        assert same(query(spark, folder).toPandas(), duck(folder, sql))


def test_the_export_holds_every_play_once(spark, small_dir, odd_dir, tmp_path):
    export = VersionedTable(spark, str(tmp_path / "export"))
    for folder in (small_dir, odd_dir):
        stored = [read_table(spark, folder, name) for name in ("fct_plays", "dim_tracks", "dim_albums", "dim_artists")]
        got = exports.export_play_history(*stored, export)
        assert same(got.toPandas(), duck(folder, exports.PLAY_HISTORY_SQL))
    assert export.read().count() == stored[0].count()


def test_a_play_that_lasts_until_the_next_one_is_no_skip(spark):
    played = [("a", 60_000, "10:00:00"), ("b", 60_001, "10:01:00"), ("c", None, "10:02:00"), ("a", 60_000, "10:02:59"),
              ("b", 1, "10:03:00")]
    items = [item(track, 1, "x", "2020", ["r"], f"2026-01-31T{time}Z") for track, _, time in played]
    for one, (_, duration, _) in zip(items, played):
        one["track"]["duration_ms"] = duration
    landed = pages(spark, [items, items[:2]])
    got = listener_profiles.compute_track_skip_rate(landed).collect()
    assert sorted((r.track_id, r.counted_plays, r.skipped_plays) for r in got) == [("a", 2, 1), ("b", 1, 1)]
    recap, = listener_profiles.compute_listener_monthly_recap(landed).collect()
    assert (recap.plays, recap.distinct_tracks, recap.new_tracks, recap.top_track_id) == (5, 3, 3, "a")
    assert recap.minutes == pytest.approx(180_002 / 60_000)
