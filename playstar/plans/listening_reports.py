"""Listener behaviour from the landed feed: activity, sessions, repeats, streaks, transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from playstar.operators.listening import listener_plays, sessionize, with_previous_play
from playstar.operators.ordering import numbered
from playstar.plans.common import feed, tables
from playstar.plans.feed_reports import ITEMS_SQL, PLAY_ID_SQL, VALID_SQL, parsed_time_sql
from playstar.schemas import PLAY_FIELDS


def _plays(spark: SparkSession, folder: str) -> DataFrame:
    # Written once to the checkpoint folder: every report below reads the
    # plays several times (self-joins by day), and the nested feed should be
    # scanned and exploded only once.
    return listener_plays(feed(spark, folder, *PLAY_FIELDS)).checkpoint(eager=True)


# DuckDB form of the listener plays, shared by the SQL statements below.
LISTENER_PLAYS_SQL = f"""{ITEMS_SQL},
raw AS (SELECT listener_id, {PLAY_ID_SQL} AS play_id, it.track.id AS track_id,
               {parsed_time_sql('it.played_at')} AS played_at FROM items WHERE {VALID_SQL}),
lp AS (SELECT listener_id, play_id, min(track_id) AS track_id, min(played_at) AS played_at
       FROM raw WHERE played_at IS NOT NULL GROUP BY 1, 2),
ordered AS (SELECT *, lag(played_at) OVER w AS prev_played_at, lag(track_id) OVER w AS prev_track_id,
                   row_number() OVER w AS seq
            FROM lp WINDOW w AS (PARTITION BY listener_id ORDER BY played_at, play_id)),
sess AS (SELECT *, CAST(sum(CASE WHEN prev_played_at IS NULL OR played_at > prev_played_at + INTERVAL 30 MINUTE
                                 THEN 1 ELSE 0 END)
                        OVER (PARTITION BY listener_id ORDER BY played_at, play_id ROWS UNBOUNDED PRECEDING) AS INTEGER)
                 AS session_index,
                 prev_played_at IS NOT NULL AND played_at <= prev_played_at + INTERVAL 30 MINUTE AS same_session
         FROM ordered)"""


def compute_listener_activity(plays: DataFrame) -> DataFrame:
    return (plays.groupBy("listener_id")
            .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("track_id").alias("distinct_tracks"),
                 F.min("played_at").alias("first_played_at"), F.max("played_at").alias("last_played_at")))


def listener_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: distinct plays and tracks, first and last play."""
    return compute_listener_activity(_plays(spark, folder))


LISTENER_ACTIVITY_SQL = f"""
WITH {LISTENER_PLAYS_SQL}
SELECT listener_id, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       min(played_at) AS first_played_at, max(played_at) AS last_played_at FROM lp GROUP BY 1
"""


def compute_listening_sessions(plays: DataFrame) -> DataFrame:
    return (sessionize(plays).groupBy("listener_id", "session_index")
            .agg(F.min("played_at").alias("session_start"), F.max("played_at").alias("session_end"),
                 F.count(F.lit(1)).alias("plays"), F.countDistinct("track_id").alias("distinct_tracks")))


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Listening sessions: plays separated by more than 30 minutes start a new one."""
    return compute_listening_sessions(_plays(spark, folder))


LISTENING_SESSIONS_SQL = f"""
WITH {LISTENER_PLAYS_SQL}
SELECT listener_id, session_index, min(played_at) AS session_start, max(played_at) AS session_end,
       count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks FROM sess GROUP BY 1, 2
"""


def compute_repeat_listens(plays: DataFrame) -> DataFrame:
    linked = with_previous_play(plays)
    repeat = (F.col("prev_track_id") == F.col("track_id")) & F.col("prev_played_at").isNotNull()
    return (linked.groupBy("listener_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count(F.when(repeat, F.lit(1))).alias("repeats"))
            .withColumn("repeat_share", F.col("repeats") / F.col("plays")))


def repeat_listens(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: plays that immediately repeat the previous play's track."""
    return compute_repeat_listens(_plays(spark, folder))


REPEAT_LISTENS_SQL = f"""
WITH {LISTENER_PLAYS_SQL}
SELECT listener_id, count(*) AS plays, count(*) FILTER (WHERE prev_track_id = track_id) AS repeats,
       count(*) FILTER (WHERE prev_track_id = track_id) / count(*) AS repeat_share FROM ordered GROUP BY 1
"""


def compute_listener_day_streaks(plays: DataFrame) -> DataFrame:
    days = plays.select("listener_id", F.to_date("played_at").alias("day")).distinct()
    # One row per active day: the per-listener window is bounded by the calendar.
    order = Window.partitionBy("listener_id").orderBy("day")
    islands = days.withColumn("island", F.date_sub("day", F.row_number().over(order)))
    runs = islands.groupBy("listener_id", "island").agg(F.count(F.lit(1)).alias("length"),
                                                         F.min("day").alias("start"))
    return (runs.groupBy("listener_id")
            .agg(F.sum("length").cast("bigint").alias("active_days"),
                 F.min(F.struct((-F.col("length")).alias("neg"), F.col("start").alias("start"))).alias("best"))
            .select("listener_id", "active_days", (-F.col("best.neg")).cast("bigint").alias("longest_streak"),
                    F.col("best.start").alias("streak_start")))


def listener_day_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per listener: active days and the longest run of consecutive active days."""
    return compute_listener_day_streaks(_plays(spark, folder))


LISTENER_DAY_STREAKS_SQL = f"""
WITH {LISTENER_PLAYS_SQL},
d AS (SELECT DISTINCT listener_id, CAST(played_at AS DATE) AS day FROM lp),
i AS (SELECT listener_id, day, day - CAST(row_number() OVER (PARTITION BY listener_id ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT listener_id, island, count(*) AS length, min(day) AS start FROM i GROUP BY 1, 2),
b AS (SELECT *, row_number() OVER (PARTITION BY listener_id ORDER BY length DESC, start) AS rn FROM r)
SELECT listener_id, (SELECT count(*) FROM d WHERE d.listener_id = b.listener_id) AS active_days,
       length AS longest_streak, start AS streak_start FROM b WHERE rn = 1
"""


def compute_next_track_transitions(plays: DataFrame) -> DataFrame:
    linked = sessionize(plays).where(F.col("new_session") == 0)
    return (linked.groupBy(F.col("prev_track_id").alias("from_track_id"), F.col("track_id").alias("to_track_id"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct("listener_id").alias("listeners")))


def next_track_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often one track directly follows another within a session."""
    return compute_next_track_transitions(_plays(spark, folder))


NEXT_TRACK_TRANSITIONS_SQL = f"""
WITH {LISTENER_PLAYS_SQL}
SELECT prev_track_id AS from_track_id, track_id AS to_track_id, count(*) AS transitions,
       count(DISTINCT listener_id) AS listeners FROM sess WHERE same_session GROUP BY 1, 2
"""


def compute_session_track_pairs(plays: DataFrame, min_sessions: int = 2, block: int = 128) -> DataFrame:
    """Track pairs that share at least ``min_sessions`` sessions.

    A pair can only reach the threshold when both tracks occur in that many
    sessions, so rarer tracks are dropped before pairs are formed (the
    a-priori rule). A session's remaining tracks are split into hash blocks of
    about ``block`` tracks, and every (block, block) pair of a session is its
    own join key: a session of a million tracks spreads its pairing work over
    many tasks instead of one.
    """
    session = ["listener_id", "session_index"]
    sessions = (sessionize(plays).where(F.col("track_id").isNotNull())
                .select(*session, "track_id").distinct())
    frequent = (sessions.groupBy("track_id").agg(F.count(F.lit(1)).alias("s"))
                .where(F.col("s") >= min_sessions).select("track_id"))
    members = sessions.join(frequent, "track_id", "left_semi")
    sizes = members.groupBy(*session).agg(F.count(F.lit(1)).alias("n"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n") / F.lit(block))).cast("int")
    members = (members.join(sizes, session)
               .withColumn("blocks", blocks)
               .withColumn("b", F.pmod(F.xxhash64("track_id"), F.col("blocks")).cast("int"))
               .checkpoint(eager=True))
    left = members.select(*session, F.col("track_id").alias("x"), F.col("b").alias("i"),
                          F.explode(F.sequence(F.col("b"), F.col("blocks") - 1)).alias("j"))
    right = members.select(*session, F.col("track_id").alias("y"), F.col("b").alias("j"),
                           F.explode(F.sequence(F.lit(0), F.col("b"))).alias("i"))
    pairs = (left.join(right, [*session, "i", "j"])
             .where((F.col("i") != F.col("j")) | (F.col("x") < F.col("y")))
             .select(F.least("x", "y").alias("track_a"), F.greatest("x", "y").alias("track_b")))
    return (pairs.groupBy("track_a", "track_b").agg(F.count(F.lit(1)).alias("sessions"))
            .where(F.col("sessions") >= min_sessions))


def session_track_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of tracks listened to in the same session in at least two sessions."""
    return compute_session_track_pairs(_plays(spark, folder))


SESSION_TRACK_PAIRS_SQL = f"""
WITH {LISTENER_PLAYS_SQL},
st AS (SELECT DISTINCT listener_id, session_index, track_id FROM sess WHERE track_id IS NOT NULL)
SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS sessions
FROM st a JOIN st b ON a.listener_id = b.listener_id AND a.session_index = b.session_index AND a.track_id < b.track_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def compute_listener_top_tracks(plays: DataFrame, top: int = 3) -> DataFrame:
    counts = (plays.where(F.col("track_id").isNotNull())
              .groupBy("listener_id", "track_id").agg(F.count(F.lit(1)).alias("plays")))
    order = Window.partitionBy("listener_id").orderBy(F.desc("plays"), F.asc("track_id"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= top).select("listener_id", "rank", "track_id", "plays"))


def listener_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's three most played tracks."""
    return compute_listener_top_tracks(_plays(spark, folder))


LISTENER_TOP_TRACKS_SQL = f"""
WITH {LISTENER_PLAYS_SQL},
c AS (SELECT listener_id, track_id, count(*) AS plays FROM lp WHERE track_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT listener_id, CAST(row_number() OVER (PARTITION BY listener_id ORDER BY plays DESC, track_id) AS INTEGER) AS rank,
             track_id, plays FROM c)
SELECT * FROM r WHERE rank <= 3
"""


PLAYS_PER_REQUEST = 50


def _gap(later: str, earlier: str) -> F.Column:
    """Seconds between two zone-less times, with their fraction."""
    return F.expr(f"cast(cast({later} - {earlier} as interval second) as decimal(20, 6))")


def compute_poll_interval_check(pages: DataFrame) -> DataFrame:
    """Per listener, the shortest stretch that holds one play more than a request returns, and the longest wait between polls.

    Plays and polls are numbered per listener and joined with those that follow, so
    no task holds all plays of a busy listener.
    """
    plays = numbered(listener_plays(pages).select("listener_id", "play_id", "played_at"), "listener_id", ["played_at", "play_id"], "n")
    polls = numbered(pages.select("listener_id", "fetched_at").distinct(), "listener_id", ["fetched_at"], "n")

    def gaps(rows: DataFrame, time: str, steps: int) -> DataFrame:
        later = rows.select("listener_id", (F.col("n") - steps).alias("n"), F.col(time).alias("later"))
        return rows.join(later, ["listener_id", "n"]).select("listener_id", _gap("later", time).alias("gap"))

    safe = gaps(plays, "played_at", PLAYS_PER_REQUEST).groupBy("listener_id").agg(F.min("gap").alias("safe"))
    longest = gaps(polls, "fetched_at", 1).groupBy("listener_id").agg(F.max("gap").alias("longest"))
    counts = plays.groupBy("listener_id").agg(F.count("*").alias("plays"))
    return (pages.select("listener_id").distinct().join(counts, "listener_id", "left").join(safe, "listener_id", "left")
            .join(longest, "listener_id", "left")
            .select("listener_id", F.coalesce("plays", F.lit(0)).alias("plays"), F.floor("safe").cast("bigint").alias("safe_interval_seconds"),
                    F.floor("longest").cast("bigint").alias("longest_poll_gap_seconds"),
                    F.coalesce(F.col("longest") > F.col("safe"), F.lit(False)).alias("at_risk")))


def poll_interval_check(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners who are polled too seldom for a source that returns at most 50 plays per request."""
    return compute_poll_interval_check(feed(spark, folder, *PLAY_FIELDS))


POLL_INTERVAL_CHECK_SQL = f"""
WITH {LISTENER_PLAYS_SQL},
s AS (SELECT listener_id, epoch_us(lead(played_at, 50) OVER (PARTITION BY listener_id ORDER BY played_at, play_id)) - epoch_us(played_at) AS gap FROM lp),
p AS (SELECT listener_id, epoch_us(lead(fetched_at) OVER (PARTITION BY listener_id ORDER BY fetched_at)) - epoch_us(fetched_at) AS gap
      FROM (SELECT DISTINCT listener_id, fetched_at FROM feed_pages)),
a AS (SELECT listener_id, count(*) AS plays, min(gap) AS safe FROM s GROUP BY 1),
b AS (SELECT listener_id, max(gap) AS longest FROM p GROUP BY 1)
SELECT b.listener_id, coalesce(plays, 0) AS plays, safe // 1000000 AS safe_interval_seconds, longest // 1000000 AS longest_poll_gap_seconds,
       coalesce(longest > safe, false) AS at_risk FROM b LEFT JOIN a USING (listener_id)
"""
