"""Audio-feature coverage: what the service answered, what changed, what a backfill would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.operators.features import latest_features
from playstar.plans.common import tables
from playstar.plans.feed_reports import LATEST_FEATURES_SQL
from playstar.schemas import FEATURE_COLUMNS, SERVICE_FIELDS


def _all_null(columns: list[str], prefix: str = "") -> F.Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{prefix}{c}").isNull()
    return cond


def compute_tracks_missing_features(dim_tracks: DataFrame, answers: DataFrame) -> DataFrame:
    missing = dim_tracks.where(_all_null(FEATURE_COLUMNS)).select("track_id")
    latest = latest_features(answers).select(
        F.col("id").alias("track_id"), (~_all_null(FEATURE_COLUMNS)).alias("service_has_answer"))
    return (missing.join(latest, "track_id", "left")
            .select("track_id", F.coalesce("service_has_answer", F.lit(False)).alias("service_has_answer")))


def tracks_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tracks without features, and whether the service can now supply them."""
    return compute_tracks_missing_features(*tables(spark, folder, "dim_tracks", "audio_features"))


_ALL_NULL_SQL = " AND ".join(f"{{p}}{c} IS NULL" for c in FEATURE_COLUMNS)

TRACKS_MISSING_FEATURES_SQL = f"""
WITH {LATEST_FEATURES_SQL}
SELECT t.track_id, coalesce(l.id IS NOT NULL AND NOT ({_ALL_NULL_SQL.format(p='l.')}), false) AS service_has_answer
FROM dim_tracks t LEFT JOIN latest l ON l.id = t.track_id WHERE {_ALL_NULL_SQL.format(p='t.')}
"""


def compute_backfill_feature_diff(dim_tracks: DataFrame, answers: DataFrame) -> DataFrame:
    latest = latest_features(answers).select(
        F.col("id").alias("track_id"), *[F.col(c).alias(f"new_{c}") for c in FEATURE_COLUMNS])
    joined = dim_tracks.where(F.col("track_id").isNotNull()).join(latest, "track_id", "left")
    changed = sum((~F.col(c).eqNullSafe(F.col(f"new_{c}"))).cast("int") for c in FEATURE_COLUMNS)
    loses = ~_all_null(FEATURE_COLUMNS) & _all_null(FEATURE_COLUMNS, "new_")
    return (joined.select("track_id", changed.cast("int").alias("changed_features"), loses.alias("loses_features"))
            .where(F.col("changed_features") > 0))


def backfill_feature_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tracks whose features a backfill would change, and those it would empty."""
    return compute_backfill_feature_diff(*tables(spark, folder, "dim_tracks", "audio_features"))


BACKFILL_FEATURE_DIFF_SQL = f"""
WITH {LATEST_FEATURES_SQL},
d AS (SELECT t.track_id,
             CAST({" + ".join(f"CAST(t.{c} IS DISTINCT FROM l.{c} AS INTEGER)" for c in FEATURE_COLUMNS)} AS INTEGER) AS changed_features,
             NOT ({_ALL_NULL_SQL.format(p='t.')}) AND ({" AND ".join(f"l.{c} IS NULL" for c in FEATURE_COLUMNS)}) AS loses_features
      FROM dim_tracks t LEFT JOIN latest l ON l.id = t.track_id WHERE t.track_id IS NOT NULL)
SELECT * FROM d WHERE changed_features > 0
"""


def compute_feature_refetch_changes(answers: DataFrame) -> DataFrame:
    fields = F.struct(*[F.col(c) for c in SERVICE_FIELDS])
    grouped = (answers.groupBy("id")
               .agg(F.countDistinct("fetched_at").alias("fetches"),
                    F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"),
                    F.min_by(fields, "fetched_at").alias("first"), F.max_by(fields, "fetched_at").alias("last"))
               .where(F.col("fetches") >= 2))
    return grouped.select(
        "id", "fetches", "first_fetched_at", "last_fetched_at",
        (F.col("last.tempo") - F.col("first.tempo")).alias("tempo_change"),
        (_all_null(SERVICE_FIELDS, "last.") & ~_all_null(SERVICE_FIELDS, "first.")).alias("became_unknown"))


def feature_refetch_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For tracks answered more than once, how the answer moved from first to latest fetch."""
    return compute_feature_refetch_changes(*tables(spark, folder, "audio_features"))


FEATURE_REFETCH_CHANGES_SQL = f"""
WITH g AS (SELECT id, count(DISTINCT fetched_at) AS fetches, min(fetched_at) AS first_fetched_at,
                  max(fetched_at) AS last_fetched_at FROM audio_features GROUP BY 1 HAVING count(DISTINCT fetched_at) >= 2),
f AS (SELECT DISTINCT a.* FROM audio_features a JOIN g ON a.id = g.id AND a.fetched_at = g.first_fetched_at),
l AS (SELECT DISTINCT a.* FROM audio_features a JOIN g ON a.id = g.id AND a.fetched_at = g.last_fetched_at)
SELECT g.id, g.fetches, g.first_fetched_at, g.last_fetched_at, l.tempo - f.tempo AS tempo_change,
       ({" AND ".join(f"l.{c} IS NULL" for c in SERVICE_FIELDS)}) AND NOT ({" AND ".join(f"f.{c} IS NULL" for c in SERVICE_FIELDS)}) AS became_unknown
FROM g JOIN f ON f.id = g.id JOIN l ON l.id = g.id
"""
