"""Reports over the landed feed: page scans, item projections and validation.

Each report reads the feed with only the item fields it names and explodes items once.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, functions as F

from playstar.functions import (complete_release_date, parse_played_at, play_key,
                                release_date_precision)
from playstar.operators import extract
from playstar.operators.incremental import absent_keys, pick_one_per_key
from playstar.operators.unnest import item_rejection, unnest_items, valid_items
from playstar.plans.common import feed, tables
from playstar.schemas import PLAY_FIELDS
from playstar.sources.tables import table_path

# DuckDB building blocks of the SQL statements below: items with their position,
# the played_at parse and the release-date completion, spelled out in SQL.
ITEMS_SQL = """items AS (
  SELECT page_id, listener_id, fetched_at, unnest(items) AS it, generate_subscripts(items, 1) - 1 AS item_index
  FROM feed_pages)"""
VALID_SQL = "it.track IS NOT NULL AND it.track.album IS NOT NULL"
PLAY_ID_SQL = "md5(coalesce(it.track.id, 'None') || '-' || coalesce(it.played_at, 'None'))"


def parsed_time_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?Z') "
            f"AND substr({col}, 12, 2) < '24' AND substr({col}, 1, 4) <> '0000' "
            f"THEN try_cast(replace(substr({col}, 1, length({col}) - 1), 'T', ' ') AS TIMESTAMP) END")


def completed_text_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[0-9]*-[0-9]*') THEN {col} || '-01' "
            f"WHEN regexp_full_match({col}, '[0-9]{{4}}') THEN {col} || '-01-01' ELSE {col} END")


def completed_date_sql(col: str) -> str:
    text = completed_text_sql(col)
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"AND substr({text}, 1, 4) <> '0000' THEN try_cast({text} AS DATE) END")


# --- scans and projections -------------------------------------------------

def compute_scan_feed(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "listener_id", "fetched_at",
                        F.coalesce(F.size("items"), F.lit(0)).cast("bigint").alias("item_count"))


def scan_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed page with its item count, read with the explicit nested schema."""
    return compute_scan_feed(feed(spark, folder, "played_at"))


SCAN_FEED_SQL = """
SELECT page_id, listener_id, fetched_at, CAST(coalesce(len(items), 0) AS BIGINT) AS item_count FROM feed_pages
"""


def compute_unnest_items(pages: DataFrame) -> DataFrame:
    return unnest_items(pages, keep=("page_id",)).select(
        "page_id", "item_index", "played_at",
        F.col("track.id").alias("track_id"), F.col("track.album.id").alias("album_id"))


def unnest_items_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per feed item with its position and raw identifying fields."""
    return compute_unnest_items(feed(spark, folder, *PLAY_FIELDS))


UNNEST_ITEMS_SQL = f"""
WITH {ITEMS_SQL}
SELECT page_id, CAST(item_index AS INTEGER) AS item_index, it.played_at AS played_at,
       it.track.id AS track_id, it.track.album.id AS album_id FROM items
"""


def compute_validate_feed_items(pages: DataFrame) -> DataFrame:
    items = unnest_items(pages, keep=("page_id",))
    return (items.select("page_id", "item_index", item_rejection().alias("reason"), "played_at")
            .where(F.col("reason").isNotNull()))


def validate_feed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: items a load would reject, with the first reason that applies."""
    return compute_validate_feed_items(feed(spark, folder, "played_at", "track.album.release_date"))


REASON_SQL = f"""CASE WHEN it.track IS NULL THEN 'no_track'
  WHEN it.track.album IS NULL THEN 'no_album'
  WHEN ({parsed_time_sql('it.played_at')}) IS NULL THEN 'bad_played_at'
  WHEN ({completed_date_sql('it.track.album.release_date')}) IS NULL THEN 'bad_release_date' END"""

VALIDATE_FEED_ITEMS_SQL = f"""
WITH {ITEMS_SQL}, r AS (SELECT page_id, CAST(item_index AS INTEGER) AS item_index, {REASON_SQL} AS reason,
  it.played_at AS played_at FROM items)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def compute_feed_quality_report(pages: DataFrame) -> DataFrame:
    items = unnest_items(pages, keep=("page_id",))
    outcome = F.coalesce(item_rejection(), F.lit("ok"))
    return (items.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("page_id").alias("pages")))


def feed_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Items and pages per validation outcome ('ok' or the rejection reason)."""
    return compute_feed_quality_report(feed(spark, folder, "played_at", "track.album.release_date"))


FEED_QUALITY_REPORT_SQL = f"""
WITH {ITEMS_SQL}
SELECT coalesce({REASON_SQL}, 'ok') AS outcome, count(*) AS items, count(DISTINCT page_id) AS pages FROM items GROUP BY 1
"""


def extract_albums_report(spark: SparkSession, folder: str) -> DataFrame:
    """Album rows of all valid items, in the staged layout, duplicates kept."""
    return extract.extract_albums(valid_items(
        feed(spark, folder, *(f"track.album.{name}" for name in ("id", "name", "release_date", "album_type"))), keep=()))


EXTRACT_ALBUMS_SQL = f"""
WITH {ITEMS_SQL}
SELECT it.track.album.id AS album_id, it.track.album.name AS name, it.track.album.release_date AS release_date,
       it.track.album.album_type AS album_type FROM items WHERE {VALID_SQL}
"""


def extract_artists_report(spark: SparkSession, folder: str) -> DataFrame:
    """The album's first artist of every valid item, duplicates kept."""
    return extract.extract_artists(valid_items(feed(spark, folder, "track.album.artists"), keep=()))


EXTRACT_ARTISTS_SQL = f"""
WITH {ITEMS_SQL}
SELECT it.track.album.artists[1].id AS artist_id, it.track.album.artists[1].name AS name,
       it.track.album.artists[1].type AS artist_type
FROM items WHERE {VALID_SQL} AND len(it.track.album.artists) > 0
"""


def extract_tracks_report(spark: SparkSession, folder: str) -> DataFrame:
    """Track rows of all valid items with the service's latest features."""
    pages = feed(spark, folder, "track.id", "track.name", "track.popularity", "track.type", "track.album.id")
    answers, = tables(spark, folder, "audio_features")
    return extract.extract_tracks(valid_items(pages, keep=()), answers)


LATEST_FEATURES_SQL = """latest AS (
  SELECT * EXCLUDE (r) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS r
                             FROM audio_features WHERE id IS NOT NULL) WHERE r = 1)"""

EXTRACT_TRACKS_SQL = f"""
WITH {ITEMS_SQL}, {LATEST_FEATURES_SQL}
SELECT it.track.id AS track_id, it.track.name AS name, it.track.popularity AS popularity, it.track.type AS track_type,
       l.danceability, l.energy, l.speechiness, l.acousticness, l.instrumentalness, l.liveness, l.valence, l.tempo,
       l.key, l.duration_ms
FROM items LEFT JOIN latest l ON l.id = it.track.id WHERE {VALID_SQL}
"""


def extract_plays_report(spark: SparkSession, folder: str) -> DataFrame:
    """Play rows of all valid items with their stable key, raw time kept."""
    return extract.extract_plays(valid_items(feed(spark, folder, *PLAY_FIELDS, "track.album.artists.id"), keep=()))


EXTRACT_PLAYS_SQL = f"""
WITH {ITEMS_SQL}
SELECT {PLAY_ID_SQL} AS play_id, it.track.id AS track_id, it.track.album.id AS album_id,
       it.track.album.artists[1].id AS artist_id, it.played_at AS played_at
FROM items WHERE {VALID_SQL}
"""


# --- value normalisation ---------------------------------------------------

def compute_normalize_release_dates(pages: DataFrame) -> DataFrame:
    raw = valid_items(pages, keep=()).select(F.col("track.album.release_date").alias("raw_release_date")).distinct()
    return raw.withColumn("release_date", complete_release_date("raw_release_date"))


def normalize_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw release date and the date the warehouse stores for it."""
    return compute_normalize_release_dates(feed(spark, folder, "track.album.release_date"))


NORMALIZE_RELEASE_DATES_SQL = f"""
WITH {ITEMS_SQL}, raw AS (SELECT DISTINCT it.track.album.release_date AS raw_release_date FROM items WHERE {VALID_SQL})
SELECT raw_release_date, {completed_date_sql('raw_release_date')} AS release_date FROM raw
"""


def compute_parse_play_times(pages: DataFrame) -> DataFrame:
    raw = valid_items(pages, keep=()).select(F.col("played_at").alias("raw_played_at")).distinct()
    return raw.withColumn("played_at", parse_played_at("raw_played_at"))


def parse_play_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw played_at text and the zone-less timestamp stored for it."""
    return compute_parse_play_times(feed(spark, folder, "played_at", "track.album.id"))


PARSE_PLAY_TIMES_SQL = f"""
WITH {ITEMS_SQL}, raw AS (SELECT DISTINCT it.played_at AS raw_played_at FROM items WHERE {VALID_SQL})
SELECT raw_played_at, {parsed_time_sql('raw_played_at')} AS played_at FROM raw
"""


def compute_release_date_precision(pages: DataFrame) -> DataFrame:
    pairs = (valid_items(pages, keep=())
             .select(F.col("track.album.id").alias("album_id"),
                     F.col("track.album.release_date").alias("raw")).distinct())
    return pairs.groupBy(release_date_precision("raw").alias("precision")).agg(F.count(F.lit(1)).alias("albums"))


def release_date_precision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (album, raw date) pairs by precision: day, month, year, invalid or missing."""
    return compute_release_date_precision(feed(spark, folder, "track.album.id", "track.album.release_date"))


RELEASE_DATE_PRECISION_SQL = f"""
WITH {ITEMS_SQL}, pairs AS (SELECT DISTINCT it.track.album.id AS album_id, it.track.album.release_date AS raw
                            FROM items WHERE {VALID_SQL})
SELECT CASE WHEN raw IS NULL THEN 'missing'
            WHEN ({completed_date_sql('raw')}) IS NULL THEN 'invalid'
            WHEN regexp_full_match(raw, '[0-9]*-[0-9]*') THEN 'month'
            WHEN regexp_full_match(raw, '[0-9]{{4}}') THEN 'year' ELSE 'day' END AS precision,
       count(*) AS albums
FROM pairs GROUP BY 1
"""


# --- landing audits ----------------------------------------------------------

def compute_duplicate_pages(pages: DataFrame) -> DataFrame:
    """Pages equal in listener, fetch time and the whole item list; the smallest id is the original.

    All item fields count, so the pages must be read whole. Only a digest of the
    items is shuffled to find suspects; whole lists are compared among those.
    """
    pages = pages.select("page_id", "listener_id", "fetched_at", "items", F.xxhash64("items").alias("digest"))
    suspects = (pages.groupBy("listener_id", "fetched_at", "digest").agg(F.count("*").alias("copies"))
                .where("copies > 1").drop("copies"))
    pages = pages.alias("p").join(suspects.alias("s"), _same("p", "s", "digest", "listener_id", "fetched_at"), "left_semi")
    content = ["listener_id", "fetched_at", "digest", "items"]
    originals = pages.groupBy(*content).agg(F.min("page_id").alias("original_page_id"))
    return (pages.alias("p").join(originals.alias("o"), _same("p", "o", *reversed(content)))
            .where("page_id != original_page_id").select("page_id", "original_page_id"))


def _same(left: str, right: str, *columns: str) -> F.Column:
    """Equal in all columns, NULL counting as equal to NULL."""
    return reduce(and_, (F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}")) for name in columns))


def duplicate_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that landed more than once, each copy with its original's id."""
    return compute_duplicate_pages(spark.read.parquet(table_path(folder, "feed_pages")))


DUPLICATE_PAGES_SQL = """
WITH g AS (SELECT page_id, min(page_id) OVER (PARTITION BY listener_id, fetched_at, items) AS original_page_id FROM feed_pages)
SELECT page_id, original_page_id FROM g WHERE page_id <> original_page_id
"""


def _valid_plays(pages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return (valid_items(pages, keep=keep)
            .withColumn("play_id", play_key(F.col("track.id"), F.col("played_at"))))


def compute_late_plays(pages: DataFrame) -> DataFrame:
    plays = (_valid_plays(pages, keep=("fetched_at",))
             .select("play_id", parse_played_at("played_at").alias("played_at"), "fetched_at")
             .where(F.col("played_at").isNotNull()))
    firsts = plays.groupBy("play_id").agg(F.min("played_at").alias("played_at"),
                                          F.min("fetched_at").alias("first_fetched_at"))
    return (firsts.where(F.col("first_fetched_at") > F.col("played_at") + F.expr("INTERVAL 48 HOURS"))
            .withColumn("lateness_seconds",
                        F.expr("timestampdiff(SECOND, played_at, first_fetched_at)").cast("bigint")))


def late_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays first landed more than 48 hours after they happened (offline devices)."""
    return compute_late_plays(feed(spark, folder, *PLAY_FIELDS))


LATE_PLAYS_SQL = f"""
WITH {ITEMS_SQL},
p AS (SELECT {PLAY_ID_SQL} AS play_id, {parsed_time_sql('it.played_at')} AS played_at, fetched_at FROM items WHERE {VALID_SQL}),
f AS (SELECT play_id, min(played_at) AS played_at, min(fetched_at) AS first_fetched_at FROM p WHERE played_at IS NOT NULL GROUP BY 1)
SELECT play_id, played_at, first_fetched_at, CAST(floor((epoch_us(first_fetched_at) - epoch_us(played_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM f WHERE first_fetched_at > played_at + INTERVAL 48 HOUR
"""


def compute_page_overlap_by_listener(pages: DataFrame) -> DataFrame:
    page_counts = pages.groupBy("listener_id").agg(F.count(F.lit(1)).alias("pages"))
    item_counts = (_valid_plays(pages, keep=("listener_id",))
                   .groupBy("listener_id")
                   .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("play_id").alias("distinct_plays")))
    return (page_counts.join(item_counts, "listener_id", "left")
            .select("listener_id", "pages",
                    F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce("distinct_plays", F.lit(0)).cast("bigint").alias("distinct_plays"))
            .withColumn("repeated_items", F.col("items") - F.col("distinct_plays")))


def page_overlap_by_listener(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: pages, landed items, distinct plays and items repeating an earlier one."""
    return compute_page_overlap_by_listener(feed(spark, folder, *PLAY_FIELDS))


PAGE_OVERLAP_BY_LISTENER_SQL = f"""
WITH {ITEMS_SQL},
pc AS (SELECT listener_id, count(*) AS pages FROM feed_pages GROUP BY 1),
ic AS (SELECT listener_id, count(*) AS items, count(DISTINCT {PLAY_ID_SQL}) AS distinct_plays FROM items WHERE {VALID_SQL} GROUP BY 1)
SELECT pc.listener_id, pc.pages, CAST(coalesce(items, 0) AS BIGINT) AS items,
       CAST(coalesce(distinct_plays, 0) AS BIGINT) AS distinct_plays,
       CAST(coalesce(items, 0) - coalesce(distinct_plays, 0) AS BIGINT) AS repeated_items
FROM pc LEFT JOIN ic ON ic.listener_id = pc.listener_id
"""


def compute_unseen_plays(pages: DataFrame, fct_plays: DataFrame) -> DataFrame:
    plays = extract.extract_plays(valid_items(pages, keep=()))
    first = pick_one_per_key(plays, "play_id", ["track_id", "album_id", "artist_id", "played_at"])
    unseen = absent_keys(first, fct_plays, "play_id", null_safe=False)
    return unseen.withColumn("played_at", parse_played_at("played_at"))


def unseen_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The play delta a load of the landed feed would append to the warehouse."""
    return compute_unseen_plays(feed(spark, folder, *PLAY_FIELDS, "track.album.artists.id"),
                                *tables(spark, folder, "fct_plays"))


UNSEEN_PLAYS_SQL = f"""
WITH {ITEMS_SQL},
p AS (SELECT {PLAY_ID_SQL} AS play_id, it.track.id AS track_id, it.track.album.id AS album_id,
             it.track.album.artists[1].id AS artist_id, it.played_at AS played_at FROM items WHERE {VALID_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY play_id ORDER BY track_id ASC NULLS LAST, album_id ASC NULLS LAST,
                                   artist_id ASC NULLS LAST, played_at ASC NULLS LAST) AS rn FROM p)
SELECT play_id, track_id, album_id, artist_id, {parsed_time_sql('played_at')} AS played_at
FROM r WHERE rn = 1 AND play_id NOT IN (SELECT play_id FROM fct_plays)
"""


def compute_popularity_conflicts(pages: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    feed = (valid_items(pages, keep=())
            .select(F.col("track.id").alias("track_id"), F.col("track.popularity").alias("popularity"))
            .where(F.col("popularity").isNotNull() & F.col("track_id").isNotNull())
            .groupBy("track_id", "popularity").agg(F.count(F.lit(1)).alias("n")))
    stored = (dim_tracks.where(F.col("track_id").isNotNull())
              .select("track_id", F.col("popularity").alias("stored_popularity")).dropDuplicates(["track_id"]))
    differs = ~F.col("popularity").eqNullSafe(F.col("stored_popularity"))
    return (feed.join(stored, "track_id")
            .groupBy("track_id", "stored_popularity")
            .agg(F.min("popularity").alias("feed_min"), F.max("popularity").alias("feed_max"),
                 F.sum(F.when(differs, F.col("n")).otherwise(0)).cast("bigint").alias("conflicting_items"))
            .where(F.col("conflicting_items") > 0))


def popularity_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored tracks whose feed popularity differs from the value kept at first load."""
    return compute_popularity_conflicts(feed(spark, folder, "track.id", "track.popularity", "track.album.id"),
                                        *tables(spark, folder, "dim_tracks"))


POPULARITY_CONFLICTS_SQL = f"""
WITH {ITEMS_SQL},
f AS (SELECT it.track.id AS track_id, it.track.popularity AS popularity FROM items
      WHERE {VALID_SQL} AND it.track.popularity IS NOT NULL)
SELECT f.track_id, t.popularity AS stored_popularity, min(f.popularity) AS feed_min, max(f.popularity) AS feed_max,
       count(*) FILTER (WHERE f.popularity IS DISTINCT FROM t.popularity) AS conflicting_items
FROM f JOIN dim_tracks t ON t.track_id = f.track_id GROUP BY 1, 2
HAVING count(*) FILTER (WHERE f.popularity IS DISTINCT FROM t.popularity) > 0
"""
