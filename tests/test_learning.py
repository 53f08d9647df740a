"""Models with no fixed output: held-out accuracy and invariants."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from playstar.operators.features import batched_service
from playstar.operators.listening import listener_plays
from playstar.plans.models import compute_next_track_recommendations, compute_popularity_from_features
from playstar.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, TRACKS
from playstar.sources.tables import read_table


def test_popularity_model_beats_the_mean_on_held_out_tracks(spark):
    # Made-up tracks whose popularity depends on energy and valence, plus noise.
    rng = np.random.default_rng(17)
    n = 600
    x = rng.random((n, len(FEATURE_COLUMNS)))
    popularity = np.clip(20 + 60 * x[:, 1] * x[:, 6] + rng.normal(0, 3, n), 0, 100).round()
    ids = [f"t{i:04d}" for i in range(n)]
    frame = pd.DataFrame(x, columns=FEATURE_COLUMNS).assign(track_id=ids, name="n", popularity=popularity,
                                                            track_type="track")
    frame["key"] = (frame["key"] * 11).round().astype("int64")
    frame["duration_ms"] = (frame["duration_ms"] * 300000).round().astype("int64")
    frame["popularity"] = frame["popularity"].astype("int64")
    tracks = spark.createDataFrame(frame[TRACKS.columns], TRACKS.stored)
    train, held = tracks.where(F.col("track_id") < "t0450"), tracks.where(F.col("track_id") >= "t0450")
    answers = held.select(F.col("track_id").alias("id"), F.lit(-6.0).alias("loudness"),
                          F.lit(dt.datetime(2022, 9, 1)).cast("timestamp_ntz").alias("fetched_at"), *FEATURE_COLUMNS)
    scored = compute_popularity_from_features(train, answers).toPandas().set_index("track_id")
    truth = frame.set_index("track_id").loc[scored.index, "popularity"]
    rmse = float(np.sqrt(((scored["predicted_popularity"] - truth) ** 2).mean()))
    baseline = float(np.sqrt(((truth - frame.loc[:449, "popularity"].mean()) ** 2).mean()))
    assert len(scored) == n - 450
    assert rmse < 0.7 * baseline


def test_recommendations_are_unplayed_and_ranked(spark, small_dir):
    pages = read_table(spark, small_dir, "feed_pages")
    recs = compute_next_track_recommendations(pages, per_listener=5).toPandas()
    played = listener_plays(pages).select("listener_id", "track_id").distinct().toPandas()
    clash = recs.merge(played, on=["listener_id", "track_id"])
    assert len(recs) > 0 and clash.empty
    for _, group in recs.groupby("listener_id"):
        assert sorted(group["rank"]) == list(range(1, len(group) + 1)) and len(group) <= 5
        ordered = group.sort_values("rank")["score"].to_numpy()
        assert (np.diff(ordered) <= 1e-12).all()


def test_a_service_gives_a_row_for_every_id(spark):
    def fetch(ids):
        # A made-up feature service that knows every id except "gone".
        known = [i for i in ids if i != "gone"]
        values = {c: [5 if c in ("key", "duration_ms") else 0.5] * len(known)
                  for c in FEATURE_SCHEMA.fieldNames()[1:]}
        return pd.DataFrame({"id": known, **values})

    ids = spark.createDataFrame([("a",), ("b",), ("gone",)], "id string")
    got = {r.id: r.energy for r in batched_service(fetch, batch_size=1)(ids).collect()}
    assert got == {"a": 0.5, "b": 0.5, "gone": None}
