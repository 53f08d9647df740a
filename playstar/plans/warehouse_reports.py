"""Reports over the loaded warehouse: plays by day, hour, track, album, artist and sound.

Each report pre-aggregates the fact table by the dimension key before it
looks up dimension columns, so a track played by a third of all plays is
reduced map-side and the join moves one row per key, not one per play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from playstar.plans.common import lookup, play_date, ranked, tables

FEATURES_ONE_ROW = ["danceability", "energy", "valence", "tempo"]


def _dated(plays: DataFrame) -> DataFrame:
    return plays.where(F.col("played_at").isNotNull()).withColumn("play_date", play_date())


def _plays_per(plays: DataFrame, *keys: str) -> DataFrame:
    return plays.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _one_row_per_key(dimension: DataFrame, key: str) -> DataFrame:
    return dimension.where(F.col(key).isNotNull()).dropDuplicates([key])


# --- plays over time -------------------------------------------------------

def compute_daily_plays(plays: DataFrame) -> DataFrame:
    return (_dated(plays).groupBy("play_date")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("track_id").alias("distinct_tracks")))


def daily_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Stored plays and distinct tracks per calendar day."""
    return compute_daily_plays(*tables(spark, folder, "fct_plays"))


DAILY_PLAYS_SQL = """
SELECT CAST(played_at AS DATE) AS play_date, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks
FROM fct_plays WHERE played_at IS NOT NULL GROUP BY 1
"""


def compute_hourly_listening_profile(plays: DataFrame) -> DataFrame:
    stamped = plays.where(F.col("played_at").isNotNull())
    return (stamped.groupBy((F.weekday("played_at") + 1).cast("int").alias("weekday"),
                            F.hour("played_at").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("plays")))


def hourly_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored plays by ISO weekday (1 = Monday) and hour of day."""
    return compute_hourly_listening_profile(*tables(spark, folder, "fct_plays"))


HOURLY_LISTENING_PROFILE_SQL = """
SELECT CAST(isodow(played_at) AS INTEGER) AS weekday, CAST(hour(played_at) AS INTEGER) AS hour, count(*) AS plays
FROM fct_plays WHERE played_at IS NOT NULL GROUP BY 1, 2
"""


def compute_rolling_7day_plays(plays: DataFrame) -> DataFrame:
    daily = _plays_per(_dated(plays), "play_date")
    span = daily.agg(F.min("play_date").alias("lo"), F.max("play_date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("play_date"))
    filled = calendar.join(daily, "play_date", "left").select(
        "play_date", F.coalesce("n", F.lit(0)).cast("bigint").alias("plays"))
    # One row per calendar day, so this unpartitioned window holds days, not plays.
    trailing = Window.orderBy("play_date").rowsBetween(-6, 0)
    return (filled.withColumn("plays_7d", F.sum("plays").over(trailing).cast("bigint"))
            .withColumn("avg_7d", F.col("plays_7d") / F.lit(7.0)))


def rolling_7day_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays with a trailing seven-day total and mean, quiet days filled with 0."""
    return compute_rolling_7day_plays(*tables(spark, folder, "fct_plays"))


ROLLING_7DAY_PLAYS_SQL = """
WITH daily AS (SELECT CAST(played_at AS DATE) AS d, count(*) AS n FROM fct_plays WHERE played_at IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS play_date FROM daily),
filled AS (SELECT play_date, coalesce(n, 0) AS plays FROM cal LEFT JOIN daily ON d = play_date)
SELECT play_date, CAST(plays AS BIGINT) AS plays,
       CAST(sum(plays) OVER (ORDER BY play_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS plays_7d,
       sum(plays) OVER (ORDER BY play_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM filled
"""


def compute_hot_track_share_daily(plays: DataFrame) -> DataFrame:
    per_track = _plays_per(_dated(plays), "play_date", "track_id")
    return (per_track.groupBy("play_date")
            .agg(F.sum("n").cast("bigint").alias("plays"),
                 # Highest count first, then the smallest id: min over (-count, id).
                 F.min(F.when(F.col("track_id").isNotNull(),
                              F.struct((-F.col("n")).alias("neg"), F.col("track_id").alias("id"))))
                 .alias("top"))
            .select("play_date", "plays", F.col("top.id").alias("top_track_id"),
                    (-F.col("top.neg")).cast("bigint").alias("top_plays"))
            .withColumn("top_share", F.col("top_plays") / F.col("plays")))


def hot_track_share_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most played track and its share of the day's plays."""
    return compute_hot_track_share_daily(*tables(spark, folder, "fct_plays"))


HOT_TRACK_SHARE_DAILY_SQL = """
WITH p AS (SELECT CAST(played_at AS DATE) AS play_date, track_id FROM fct_plays WHERE played_at IS NOT NULL),
tot AS (SELECT play_date, count(*) AS plays FROM p GROUP BY 1),
per AS (SELECT play_date, track_id, count(*) AS n FROM p WHERE track_id IS NOT NULL GROUP BY 1, 2),
top AS (SELECT play_date, track_id, n, row_number() OVER (PARTITION BY play_date ORDER BY n DESC, track_id) AS r FROM per)
SELECT tot.play_date, tot.plays, top.track_id AS top_track_id, top.n AS top_plays, top.n / tot.plays AS top_share
FROM tot LEFT JOIN top ON top.play_date = tot.play_date AND top.r = 1
"""


def compute_new_track_discoveries(plays: DataFrame) -> DataFrame:
    firsts = (plays.where(F.col("track_id").isNotNull() & F.col("played_at").isNotNull())
              .groupBy("track_id").agg(F.min("played_at").alias("played_at")))
    return firsts.groupBy(play_date().alias("play_date")).agg(F.count(F.lit(1)).alias("new_tracks"))


def new_track_discoveries(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many tracks were played for the first time ever."""
    return compute_new_track_discoveries(*tables(spark, folder, "fct_plays"))


NEW_TRACK_DISCOVERIES_SQL = """
SELECT CAST(f AS DATE) AS play_date, count(*) AS new_tracks
FROM (SELECT track_id, min(played_at) AS f FROM fct_plays
      WHERE track_id IS NOT NULL AND played_at IS NOT NULL GROUP BY 1) GROUP BY 1
"""


# --- tracks, albums, artists ---------------------------------------------

def compute_top_tracks(plays: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    counts = _plays_per(plays.where(F.col("track_id").isNotNull()), "track_id").withColumnRenamed("n", "plays")
    top = ranked(counts, [F.desc("plays"), F.asc("track_id")], 10)
    return lookup(top, dim_tracks, "track_id", ["name"]).select("rank", "track_id", "name", "plays")


def top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played tracks with their names."""
    return compute_top_tracks(*tables(spark, folder, "fct_plays", "dim_tracks"))


TOP_TRACKS_SQL = """
WITH c AS (SELECT track_id, count(*) AS plays FROM fct_plays WHERE track_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY plays DESC, track_id) AS INTEGER) AS rank, track_id, plays FROM c)
SELECT r.rank, r.track_id, d.name, r.plays FROM r LEFT JOIN dim_tracks d ON d.track_id = r.track_id WHERE r.rank <= 10
"""


def compute_top_albums(plays: DataFrame, dim_albums: DataFrame) -> DataFrame:
    counts = _plays_per(plays.where(F.col("album_id").isNotNull()), "album_id").withColumnRenamed("n", "plays")
    top = ranked(counts, [F.desc("plays"), F.asc("album_id")], 10)
    named = lookup(top, dim_albums, "album_id", ["name", "release_date"])
    return named.select("rank", "album_id", "name", F.year("release_date").cast("int").alias("release_year"), "plays")


def top_albums(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most played albums with name and release year."""
    return compute_top_albums(*tables(spark, folder, "fct_plays", "dim_albums"))


TOP_ALBUMS_SQL = """
WITH c AS (SELECT album_id, count(*) AS plays FROM fct_plays WHERE album_id IS NOT NULL GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY plays DESC, album_id) AS INTEGER) AS rank, album_id, plays FROM c)
SELECT r.rank, r.album_id, d.name, CAST(year(d.release_date) AS INTEGER) AS release_year, r.plays
FROM r LEFT JOIN dim_albums d ON d.album_id = r.album_id WHERE r.rank <= 10
"""


def compute_top_artists_by_month(plays: DataFrame, dim_artists: DataFrame) -> DataFrame:
    monthly = (plays.where(F.col("played_at").isNotNull() & F.col("artist_id").isNotNull())
               .groupBy(F.date_format("played_at", "yyyy-MM").alias("month"), "artist_id")
               .agg(F.count(F.lit(1)).alias("plays")))
    order = Window.partitionBy("month").orderBy(F.desc("plays"), F.asc("artist_id"))
    # rank <= 5 lets Spark keep only each partition's best rows before the shuffle.
    top = monthly.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= 5)
    return lookup(top, dim_artists, "artist_id", ["name"]).select("month", "rank", "artist_id", "name", "plays")


def top_artists_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """For each month, the five most played artists."""
    return compute_top_artists_by_month(*tables(spark, folder, "fct_plays", "dim_artists"))


TOP_ARTISTS_BY_MONTH_SQL = """
WITH m AS (SELECT strftime(played_at, '%Y-%m') AS month, artist_id, count(*) AS plays FROM fct_plays
           WHERE played_at IS NOT NULL AND artist_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY plays DESC, artist_id) AS INTEGER) AS rank, artist_id, plays FROM m),
a AS (SELECT artist_id, min(name) AS name FROM dim_artists WHERE artist_id IS NOT NULL GROUP BY 1)
SELECT r.month, r.rank, r.artist_id, a.name, r.plays FROM r LEFT JOIN a ON a.artist_id = r.artist_id WHERE r.rank <= 5
"""


def compute_track_play_stats(plays: DataFrame) -> DataFrame:
    return (plays.where(F.col("track_id").isNotNull()).groupBy("track_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.min("played_at").alias("first_played_at"),
                 F.max("played_at").alias("last_played_at"),
                 F.countDistinct(play_date()).alias("active_days")))


def track_play_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per track: plays, first and last play, and days with a play."""
    return compute_track_play_stats(*tables(spark, folder, "fct_plays"))


TRACK_PLAY_STATS_SQL = """
SELECT track_id, count(*) AS plays, min(played_at) AS first_played_at, max(played_at) AS last_played_at,
       count(DISTINCT CAST(played_at AS DATE)) AS active_days
FROM fct_plays WHERE track_id IS NOT NULL GROUP BY 1
"""


def compute_artist_reach(plays: DataFrame) -> DataFrame:
    return (plays.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.countDistinct("track_id").alias("distinct_tracks"),
                 F.countDistinct("album_id").alias("distinct_albums")))


def artist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist: plays, and distinct tracks and albums of theirs that were played."""
    return compute_artist_reach(*tables(spark, folder, "fct_plays"))


ARTIST_REACH_SQL = """
SELECT artist_id, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks, count(DISTINCT album_id) AS distinct_albums
FROM fct_plays WHERE artist_id IS NOT NULL GROUP BY 1
"""


def compute_release_decade_plays(plays: DataFrame, dim_albums: DataFrame) -> DataFrame:
    per_album = _plays_per(plays, "album_id")
    albums = _one_row_per_key(dim_albums, "album_id").select("album_id", "release_date")
    joined = per_album.join(albums, "album_id", "left")
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int")
    return joined.groupBy(decade.alias("decade")).agg(F.sum("n").cast("bigint").alias("plays"))


def release_decade_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays by the decade in which the played album was released."""
    return compute_release_decade_plays(*tables(spark, folder, "fct_plays", "dim_albums"))


RELEASE_DECADE_PLAYS_SQL = """
SELECT CAST(floor(year(a.release_date) / 10) * 10 AS INTEGER) AS decade, count(*) AS plays
FROM fct_plays p LEFT JOIN dim_albums a ON a.album_id = p.album_id GROUP BY 1
"""


def compute_album_type_share(plays: DataFrame, dim_albums: DataFrame) -> DataFrame:
    per_album = _plays_per(plays, "album_id")
    albums = _one_row_per_key(dim_albums, "album_id").select("album_id", "album_type")
    by_type = (per_album.join(albums, "album_id", "left")
               .groupBy("album_type").agg(F.sum("n").cast("bigint").alias("plays")))
    # One row per album type: an unpartitioned window over a handful of rows.
    return by_type.withColumn("share", F.col("plays") / F.sum("plays").over(Window.partitionBy()))


def album_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of plays by album type (album, single, compilation)."""
    return compute_album_type_share(*tables(spark, folder, "fct_plays", "dim_albums"))


ALBUM_TYPE_SHARE_SQL = """
SELECT a.album_type, count(*) AS plays, count(*) / (SELECT count(*) FROM fct_plays) AS share
FROM fct_plays p LEFT JOIN dim_albums a ON a.album_id = p.album_id GROUP BY 1
"""


# --- sound ---------------------------------------------------------------

def _tracks_with(dim_tracks: DataFrame, *columns: str) -> DataFrame:
    return _one_row_per_key(dim_tracks, "track_id").select("track_id", *columns)


def compute_daily_listening_minutes(plays: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    per_track = _plays_per(_dated(plays), "play_date", "track_id")
    joined = per_track.join(_tracks_with(dim_tracks, "duration_ms"), "track_id", "left")
    timed = F.col("duration_ms").isNotNull()
    return (joined.groupBy("play_date")
            .agg(F.sum("n").cast("bigint").alias("plays"),
                 F.sum(F.when(timed, F.col("n")).otherwise(0)).cast("bigint").alias("timed_plays"),
                 (F.coalesce(F.sum(F.col("n") * F.col("duration_ms")), F.lit(0)) / F.lit(60000.0))
                 .alias("minutes")))


def daily_listening_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Total listening minutes per day, from each play's track duration."""
    return compute_daily_listening_minutes(*tables(spark, folder, "fct_plays", "dim_tracks"))


DAILY_LISTENING_MINUTES_SQL = """
SELECT CAST(p.played_at AS DATE) AS play_date, count(*) AS plays, count(t.duration_ms) AS timed_plays,
       coalesce(sum(t.duration_ms), 0) / 60000.0 AS minutes
FROM fct_plays p LEFT JOIN dim_tracks t ON t.track_id = p.track_id
WHERE p.played_at IS NOT NULL GROUP BY 1
"""


def compute_daily_mood(plays: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    per_track = _plays_per(_dated(plays), "play_date", "track_id")
    joined = per_track.join(_tracks_with(dim_tracks, "valence", "energy"), "track_id", "left")

    def weighted_mean(c: str):
        known = F.col(c).isNotNull()
        return (F.sum(F.when(known, F.col("n") * F.col(c)))
                / F.sum(F.when(known, F.col("n")))).alias(f"avg_{c}")

    return (joined.groupBy("play_date")
            .agg(F.sum("n").cast("bigint").alias("plays"), weighted_mean("valence"), weighted_mean("energy")))


def daily_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the play-weighted mean valence and energy."""
    return compute_daily_mood(*tables(spark, folder, "fct_plays", "dim_tracks"))


DAILY_MOOD_SQL = """
SELECT CAST(p.played_at AS DATE) AS play_date, count(*) AS plays, avg(t.valence) AS avg_valence, avg(t.energy) AS avg_energy
FROM fct_plays p LEFT JOIN dim_tracks t ON t.track_id = p.track_id
WHERE p.played_at IS NOT NULL GROUP BY 1
"""


def compute_tempo_bands(plays: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    per_track = _plays_per(plays.where(F.col("track_id").isNotNull()), "track_id")
    tempos = _tracks_with(dim_tracks, "tempo").where(F.col("tempo").isNotNull())
    band = (F.floor(F.col("tempo") / 20) * 20).cast("int")
    return (per_track.join(tempos, "track_id")
            .groupBy(band.alias("band")).agg(F.sum("n").cast("bigint").alias("plays")))


def tempo_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Plays over 20-BPM tempo bands."""
    return compute_tempo_bands(*tables(spark, folder, "fct_plays", "dim_tracks"))


TEMPO_BANDS_SQL = """
SELECT CAST(floor(t.tempo / 20) * 20 AS INTEGER) AS band, count(*) AS plays
FROM fct_plays p JOIN dim_tracks t ON t.track_id = p.track_id WHERE t.tempo IS NOT NULL GROUP BY 1
"""


def compute_popularity_bands(dim_tracks: DataFrame, plays: DataFrame) -> DataFrame:
    band = (F.least(F.floor(F.col("popularity") / 10), F.lit(9)) * 10).cast("int")
    tracks = dim_tracks.where(F.col("popularity").isNotNull()).select("track_id", band.alias("band"))
    per_track = _plays_per(plays.where(F.col("track_id").isNotNull()), "track_id")
    return (tracks.join(per_track, "track_id", "left")
            .groupBy("band")
            .agg(F.count(F.lit(1)).alias("tracks"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("plays")))


def popularity_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Tracks and their plays over popularity bands of ten points (90-100 is one band)."""
    return compute_popularity_bands(*tables(spark, folder, "dim_tracks", "fct_plays"))


POPULARITY_BANDS_SQL = """
WITH t AS (SELECT track_id, CAST(least(floor(popularity / 10), 9) * 10 AS INTEGER) AS band FROM dim_tracks WHERE popularity IS NOT NULL),
c AS (SELECT track_id, count(*) AS n FROM fct_plays WHERE track_id IS NOT NULL GROUP BY 1)
SELECT band, count(*) AS tracks, CAST(coalesce(sum(n), 0) AS BIGINT) AS plays FROM t LEFT JOIN c ON c.track_id = t.track_id GROUP BY 1
"""


def compute_artist_feature_profile(plays: DataFrame, dim_tracks: DataFrame) -> DataFrame:
    pairs = (plays.where(F.col("artist_id").isNotNull() & F.col("track_id").isNotNull())
             .select("artist_id", "track_id").distinct())
    joined = pairs.join(_tracks_with(dim_tracks, *FEATURES_ONE_ROW), "track_id")
    return (joined.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("tracks"), *[F.avg(c).alias(f"avg_{c}") for c in FEATURES_ONE_ROW]))


def artist_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per artist, mean features over the distinct played tracks of theirs."""
    return compute_artist_feature_profile(*tables(spark, folder, "fct_plays", "dim_tracks"))


ARTIST_FEATURE_PROFILE_SQL = """
WITH pairs AS (SELECT DISTINCT artist_id, track_id FROM fct_plays WHERE artist_id IS NOT NULL AND track_id IS NOT NULL)
SELECT pairs.artist_id, count(*) AS tracks, avg(t.danceability) AS avg_danceability, avg(t.energy) AS avg_energy,
       avg(t.valence) AS avg_valence, avg(t.tempo) AS avg_tempo
FROM pairs JOIN dim_tracks t ON t.track_id = pairs.track_id GROUP BY 1
"""


# --- integrity -------------------------------------------------------------

KEYS = (("dim_albums", "album_id"), ("dim_artists", "artist_id"),
        ("dim_tracks", "track_id"), ("fct_plays", "play_id"))


def compute_warehouse_key_audit(frames: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, key in KEYS:
        per_key = frames[name].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        present = F.col(key).isNotNull()
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.count(key).alias("distinct_keys"),
            F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
            F.count(F.when(present & (F.col("n") > 1), F.lit(1))).alias("repeated_keys")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def warehouse_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per warehouse table: rows, distinct keys, rows without a key, keys held twice."""
    return compute_warehouse_key_audit(
        {name: df for (name, _), df in zip(KEYS, tables(spark, folder, *[n for n, _ in KEYS]))})


WAREHOUSE_KEY_AUDIT_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT {key}) AS distinct_keys,
       count(*) - count({key}) AS null_key_rows,
       (SELECT count(*) FROM (SELECT {key} FROM {name} WHERE {key} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
FROM {name}""" for name, key in KEYS)


def compute_orphan_fact_keys(plays: DataFrame, dim_tracks: DataFrame, dim_albums: DataFrame,
                             dim_artists: DataFrame) -> DataFrame:
    parts = []
    for dimension, key, dim in (("track", "track_id", dim_tracks), ("album", "album_id", dim_albums),
                                ("artist", "artist_id", dim_artists)):
        facts = plays.where(F.col(key).isNotNull()).select("play_id", F.col(key).alias("missing_id"))
        keys = dim.select(F.col(key).alias("missing_id")).where(F.col("missing_id").isNotNull())
        parts.append(facts.join(keys, "missing_id", "left_anti")
                     .select("play_id", F.lit(dimension).alias("dimension"), "missing_id"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def orphan_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Plays whose track, album or artist has no dimension row."""
    return compute_orphan_fact_keys(*tables(spark, folder, "fct_plays", "dim_tracks", "dim_albums", "dim_artists"))


ORPHAN_FACT_KEYS_SQL = " UNION ALL ".join(f"""
SELECT play_id, '{dim}' AS dimension, {key} AS missing_id FROM fct_plays p
WHERE {key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {table} d WHERE d.{key} = p.{key})"""
    for dim, key, table in (("track", "track_id", "dim_tracks"), ("album", "album_id", "dim_albums"),
                            ("artist", "artist_id", "dim_artists")))


# --- release uptake ----------------------------------------------------------

UPTAKE_BANDS = ((None, -1, "pre_release"), (0, 7, "0-7d"), (8, 30, "8-30d"), (31, 365, "31-365d"),
                (366, 1826, "1-5y"), (1827, None, "5y+"))


def _uptake_band(lag: F.Column) -> F.Column:
    band = F.when(lag.isNull(), F.lit("unknown"))
    for low, high, name in UPTAKE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (lag >= low)
        if high is not None:
            cond = cond & (lag <= high)
        band = band.when(cond, F.lit(name))
    return band


def compute_release_uptake(plays: DataFrame, dim_albums: DataFrame) -> DataFrame:
    per_album_day = _plays_per(plays.withColumn("play_date", play_date()), "album_id", "play_date")
    albums = _one_row_per_key(dim_albums, "album_id").select("album_id", "release_date")
    lag = F.datediff("play_date", "release_date")
    return (per_album_day.join(albums, "album_id", "left")
            .groupBy(_uptake_band(lag).alias("lag_band"))
            .agg(F.sum("n").cast("bigint").alias("plays")))


def release_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """How soon after release albums are played: plays by days from release date to play date.

    Bands: pre_release, 0-7d, 8-30d, 31-365d, 1-5y, 5y+, and unknown when the play has no time,
    its album has no dimension row, or the release date is missing.
    """
    return compute_release_uptake(*tables(spark, folder, "fct_plays", "dim_albums"))


RELEASE_UPTAKE_SQL = """
WITH l AS (SELECT CAST(p.played_at AS DATE) - a.release_date AS lag FROM fct_plays p
           LEFT JOIN dim_albums a ON a.album_id = p.album_id)
SELECT CASE WHEN lag IS NULL THEN 'unknown' WHEN lag <= -1 THEN 'pre_release' WHEN lag <= 7 THEN '0-7d'
            WHEN lag <= 30 THEN '8-30d' WHEN lag <= 365 THEN '31-365d' WHEN lag <= 1826 THEN '1-5y' ELSE '5y+' END
       AS lag_band, count(*) AS plays
FROM l GROUP BY 1
"""
