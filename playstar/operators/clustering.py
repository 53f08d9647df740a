"""Lloyd's k-means with a deterministic start, as distributed passes.

The k centres are a bounded set (k rows of a few values) that travels to the
tasks with each pass. Inside a task, numpy assigns the partition's points to
their nearest centre and returns only per-cluster partial sums and counts
(k rows per task); the Spark driver adds those up into the next centres. The points
never move, and no pass depends on the previous pass's plan.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F


def _partials_schema(features: list[str]) -> str:
    return "cluster int, n long, changed long, " + ", ".join(f"s_{c} double" for c in features)


def kmeans(points: DataFrame, key: str, features: list[str], k: int, max_passes: int = 50) -> DataFrame:
    """Cluster points; returns key, cluster (0..k-1) and distance to the final centre.

    Start: the vectors of the k points with the smallest keys (the i-th is
    cluster i). Each pass assigns every point to its nearest centre, then moves
    each centre to the mean of its points (an empty cluster keeps its centre).
    Stops when a pass changes no assignment, or after ``max_passes``.
    """
    def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        # Index of the nearest centre per row, ties to the lowest index. Defined
        # here so the task functions below ship by value and executors need
        # only numpy and pandas, not this package.
        squared = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
        return squared.argmin(axis=1)

    seeds = points.orderBy(key).limit(k).collect()
    centres = np.array([[float(row[c]) for c in features] for row in seeds])
    key_type = points.schema[key].dataType.simpleString()
    if not len(centres):
        return points.sparkSession.createDataFrame([], f"{key} {key_type}, cluster int, distance double")
    vectors = points.select(key, *[F.col(c).cast("double").alias(c) for c in features])
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    previous: np.ndarray | None = None
    for _ in range(max_passes):
        current, before = centres, previous

        def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            changed, count = 0, np.zeros(len(current), np.int64)
            sums = np.zeros((len(current), len(features)))
            for pdf in batches:
                x = pdf[features].to_numpy(dtype=float)
                assign = nearest(x, current)
                changed += len(x) if before is None else int((assign != nearest(x, before)).sum())
                np.add.at(sums, assign, x)
                count += np.bincount(assign, minlength=len(current))
            out = pd.DataFrame(sums, columns=[f"s_{c}" for c in features])
            out.insert(0, "changed", [changed] + [0] * (len(current) - 1))
            out.insert(0, "n", count)
            out.insert(0, "cluster", np.arange(len(current), dtype=np.int32))
            yield out

        # k rows per task reach the driver (bounded by k x partitions); no shuffle per pass.
        parts = vectors.mapInPandas(partials, _partials_schema(features)).collect()
        n = np.zeros(len(centres))
        sums = np.zeros((len(centres), len(features)))
        moved = 0
        for row in parts:
            n[row["cluster"]] += row["n"]
            sums[row["cluster"]] += [row[f"s_{c}"] for c in features]
            moved += row["changed"]
        new = centres.copy()
        filled = n > 0
        new[filled] = sums[filled] / n[filled, None]
        previous, centres = centres, new
        if moved == 0:
            break
    vectors.unpersist()
    assigning, final = previous, centres

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            assign = nearest(x, assigning)
            distance = np.sqrt(((x - final[assign]) ** 2).sum(-1))
            yield pd.DataFrame({key: pdf[key], "cluster": assign.astype(np.int32), "distance": distance})

    return vectors.mapInPandas(label, f"{key} {key_type}, cluster int, distance double")
