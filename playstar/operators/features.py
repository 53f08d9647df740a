"""Audio features: the service's latest answer per track, lookups and refreshes."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from playstar.schemas import FEATURE_COLUMNS, FEATURE_SCHEMA, SERVICE_FIELDS


def latest_features(answers: DataFrame) -> DataFrame:
    """One row per track id: the answer with the latest ``fetched_at``.

    Rows sharing id and fetched_at are copies, so ``max_by`` is deterministic.
    It is a partial aggregate: a track fetched many times collapses map-side.
    """
    fields = F.struct(*[F.col(c) for c in SERVICE_FIELDS])
    return (answers.where(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.max_by(fields, "fetched_at").alias("answer"))
            .select("id", *[F.col("answer").getField(c).alias(c) for c in SERVICE_FIELDS]))


def attach_features(tracks: DataFrame, answers: DataFrame, key: str = "track_id") -> DataFrame:
    """Left-join the ten stored features of the latest answer onto track rows.

    Every input row yields exactly one output row; a NULL key finds no answer.
    The answer side has one row per id, so repeats on the track side (a hit
    played millions of times) never multiply rows; AQE splits a skewed key.
    """
    latest = latest_features(answers).select(
        F.col("id").alias("_feature_id"), *[F.col(c) for c in FEATURE_COLUMNS])
    return (tracks.join(latest, tracks[key] == latest["_feature_id"], "left")
            .drop("_feature_id"))


def fetch_features(ids: DataFrame, answers: DataFrame) -> DataFrame:
    """One service record per distinct non-NULL id, all eleven fields, NULL when unanswered."""
    distinct_ids = ids.where(F.col("id").isNotNull()).distinct()
    latest = latest_features(answers)
    return (distinct_ids.join(latest, "id", "left")
            .select("id", *SERVICE_FIELDS))


# A feature service: takes distinct ids (column ``id``), gives one row of FEATURE_SCHEMA for each that it could ask for.
FeatureService = Callable[[DataFrame], DataFrame]
BatchFetcher = Callable[[list[str]], pd.DataFrame]


def answers_as_service(answers: DataFrame) -> FeatureService:
    """A service that gives the latest of the answers in a table."""
    return lambda ids: fetch_features(ids, answers)


def batched_service(fetch_batch: BatchFetcher, batch_size: int = 100) -> FeatureService:
    """A service that is asked from the executors, for about ``batch_size`` ids at a time and never for more.

    ``fetch_batch`` takes a list of ids and returns a pandas frame with the
    columns of :data:`FEATURE_SCHEMA`; unknown ids may be absent from it. When it
    raises, its ids get no row and the error is logged, so that the answers of other
    requests aren't lost with the job. Almost every task makes one request; at most
    as many run at once as the session has cores.
    """
    columns = [f.name for f in FEATURE_SCHEMA.fields]
    integers = [f.name for f in FEATURE_SCHEMA.fields if f.dataType.simpleString() == "bigint"]

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = pdf["id"].tolist()
            for start in range(0, len(values), batch_size):
                chunk = values[start:start + batch_size]
                try:
                    answer = fetch_batch(chunk)
                except Exception:
                    logging.exception("no answer for %d ids", len(chunk))
                    continue
                found = pd.DataFrame({"id": chunk}).merge(answer, on="id", how="left").reindex(columns=columns)
                # Unanswered ids leave NaN in integer fields; keep them as nullable integers.
                yield found.astype({c: "Int64" for c in integers})

    def ask(ids: DataFrame) -> DataFrame:
        # Hashing spreads ids unevenly; aiming at 70% of a batch keeps nearly all tasks within one request.
        requests = math.ceil(ids.count() / (0.7 * batch_size)) or 1
        return ids.select("id").repartition(requests, "id").mapInPandas(fetch_partition, FEATURE_SCHEMA)

    return ask
