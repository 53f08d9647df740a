"""Streaming jobs over a landing folder, with a stop and restart between arrivals."""

from __future__ import annotations

import datetime as dt

import pytest

from playstar.streaming import plays, sinks
from tests.feeds import SMALL_FEED_ITEMS, pages
from tests.test_versions import interrupted_after


def test_dedupe_and_hourly_counts_survive_restart(spark, tmp_path):
    landing, sink, hourly = str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "hourly")
    late = pages(spark, [SMALL_FEED_ITEMS[:3]], fetched=dt.datetime(2022, 9, 14))
    early = pages(spark, [SMALL_FEED_ITEMS], fetched=dt.datetime(2022, 9, 12))
    late.write.parquet(f"{landing}/0")
    for start in (plays.run_dedupe_plays, plays.run_plays_per_hour):
        start(spark, f"{landing}/*", str(tmp_path / start.__name__), sink if start is plays.run_dedupe_plays
              else hourly).awaitTermination()
    early.write.parquet(f"{landing}/1")
    for start in (plays.run_dedupe_plays, plays.run_plays_per_hour):
        start(spark, f"{landing}/*", str(tmp_path / start.__name__), sink if start is plays.run_dedupe_plays
              else hourly).awaitTermination()
    firsts = {r.play_id: r.first_fetched_at for r in plays.read_result(spark, sink, "play_id").collect()}
    assert len(firsts) == 4 and set(firsts.values()) == {dt.datetime(2022, 9, 12)}
    hours = {r.window_start: r.plays for r in plays.read_result(spark, hourly, "window_start").collect()}
    assert hours == {dt.datetime(2022, 9, 11, 8): 3, dt.datetime(2022, 9, 12, 9): 1}


def test_a_batch_that_stops_anywhere_is_replayed_without_loss(spark, tmp_path, monkeypatch):
    def batch(*rows):
        return spark.createDataFrame(rows, "hour int, plays int")

    path = str(tmp_path / "counts")
    monkeypatch.setattr(sinks, "MERGE_AFTER", 3)
    for number in range(4):
        if number == 3:  # The table is about to be merged and then extended: stop at every publication in turn.
            for publications in (0, 1):
                with interrupted_after(monkeypatch, publications), pytest.raises(KeyboardInterrupt):
                    sinks.upsert(batch((3, 1), (0, 13)), 3, path, ["hour"])
                assert {r.hour: r.plays for r in sinks.read_upserted(spark, path, ["hour"]).collect()} == {0: 12, 1: 1, 2: 1}
        sinks.upsert(batch((number, 1), (0, 10 + number)) if number else batch((0, 10)), number, path, ["hour"])
    assert {r.hour: r.plays for r in sinks.read_upserted(spark, path, ["hour"]).collect()} == {0: 13, 1: 1, 2: 1, 3: 1}
