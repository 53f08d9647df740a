"""Approximate answers that stay cheap at any scale: sketches merged map-side.

Distinct counts use HyperLogLog++ (``approx_count_distinct`` with 1% relative
standard deviation), quantiles use mergeable quantile summaries
(``percentile_approx``); both keep a bounded buffer per group, whatever the
number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.functions import parse_played_at
from playstar.operators.unnest import valid_items
from playstar.plans.common import feed, tables
from playstar.plans.feed_reports import ITEMS_SQL, VALID_SQL, parsed_time_sql

DISTINCT_RSD = 0.01
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000


def compute_approx_daily_listeners(pages: DataFrame) -> DataFrame:
    items = valid_items(pages, keep=("listener_id",))
    dated = (items.select("listener_id", F.to_date(parse_played_at("played_at")).alias("play_date"))
             .where(F.col("play_date").isNotNull()))
    return dated.groupBy("play_date").agg(
        F.approx_count_distinct("listener_id", DISTINCT_RSD).cast("double").alias("approx_listeners"))


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active listeners per day in the landed feed."""
    return compute_approx_daily_listeners(feed(spark, folder, "played_at", "track.album.id"))


APPROX_DAILY_LISTENERS_SQL = f"""
WITH {ITEMS_SQL}, d AS (SELECT listener_id, CAST({parsed_time_sql('it.played_at')} AS DATE) AS play_date FROM items WHERE {VALID_SQL})
SELECT play_date, CAST(count(DISTINCT listener_id) AS DOUBLE) AS approx_listeners FROM d WHERE play_date IS NOT NULL GROUP BY 1
"""


def compute_approx_distinct_tracks_daily(plays: DataFrame) -> DataFrame:
    return (plays.where(F.col("played_at").isNotNull())
            .groupBy(F.to_date("played_at").alias("play_date"))
            .agg(F.approx_count_distinct("track_id", DISTINCT_RSD).cast("double").alias("approx_tracks")))


def approx_distinct_tracks_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tracks played per day in the warehouse."""
    return compute_approx_distinct_tracks_daily(*tables(spark, folder, "fct_plays"))


APPROX_DISTINCT_TRACKS_DAILY_SQL = """
SELECT CAST(played_at AS DATE) AS play_date, CAST(count(DISTINCT track_id) AS DOUBLE) AS approx_tracks
FROM fct_plays WHERE played_at IS NOT NULL GROUP BY 1
"""


def compute_approx_tempo_quantiles(plays: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    """Play-weighted tempo quantiles: each play contributes its track's tempo.

    The join to the track dimension is left to Catalyst and AQE (broadcast when
    the measured tempo table is small, otherwise a shuffle join whose skewed
    hit-track partition is split); the quantile summaries merge map-side.
    """
    tempos = (dim_tracks.where(F.col("track_id").isNotNull() & F.col("tempo").isNotNull())
              .select("track_id", "tempo").dropDuplicates(["track_id"]))
    played = plays.where(F.col("track_id").isNotNull()).select("track_id").join(tempos, "track_id")
    summary = played.agg(F.percentile_approx("tempo", QUANTILES, QUANTILE_ACCURACY).alias("values"))
    return summary.select(F.posexplode("values").alias("i", "tempo")).select(
        F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"), "tempo")


def approx_tempo_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles (5, 25, 50, 75, 95%) of played tempo, weighted by plays."""
    return compute_approx_tempo_quantiles(*tables(spark, folder, "fct_plays", "dim_tracks"))


def compute_approx_heavy_hitter_tracks(plays: DataFrame, share: float = 0.01) -> DataFrame:
    """Tracks holding at least ``share`` of all plays, with their play counts.

    Counting per track is a partial aggregate (a hit's rows collapse map-side,
    before the shuffle), so the counts are exact at the cost of one shuffle of
    distinct track ids; the total is one scalar aggregate.
    """
    total = plays.count()
    counts = (plays.where(F.col("track_id").isNotNull()).groupBy("track_id")
              .agg(F.count(F.lit(1)).alias("n")))
    return (counts.where(F.col("n") >= F.lit(share * total))
            .select("track_id", F.col("n").cast("double").alias("approx_plays")))


def approx_heavy_hitter_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks that each take at least one percent of all stored plays."""
    return compute_approx_heavy_hitter_tracks(*tables(spark, folder, "fct_plays"))


APPROX_HEAVY_HITTER_TRACKS_SQL = """
SELECT track_id, CAST(count(*) AS DOUBLE) AS approx_plays FROM fct_plays WHERE track_id IS NOT NULL
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM fct_plays)
"""
