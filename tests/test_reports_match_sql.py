"""Every report with a DuckDB statement of its result returns the same rows, on the small and odd tables."""

from __future__ import annotations

import pytest

from playstar.plans import (approx_reports, feature_reports, feed_reports, listening_reports, models, staging_reports,
                            warehouse_reports)
from tests.compare import same
from tests.conftest import duck

CASES = [
    (feature_reports.tracks_missing_features, feature_reports.TRACKS_MISSING_FEATURES_SQL),
    (feature_reports.backfill_feature_diff, feature_reports.BACKFILL_FEATURE_DIFF_SQL),
    (feature_reports.feature_refetch_changes, feature_reports.FEATURE_REFETCH_CHANGES_SQL),
    (feed_reports.late_plays, feed_reports.LATE_PLAYS_SQL),
    (feed_reports.page_overlap_by_listener, feed_reports.PAGE_OVERLAP_BY_LISTENER_SQL),
    (feed_reports.release_date_precision_report, feed_reports.RELEASE_DATE_PRECISION_SQL),
    (feed_reports.feed_quality_report, feed_reports.FEED_QUALITY_REPORT_SQL),
    (feed_reports.scan_feed, feed_reports.SCAN_FEED_SQL),
    (feed_reports.unnest_items_report, feed_reports.UNNEST_ITEMS_SQL),
    (feed_reports.validate_feed_items, feed_reports.VALIDATE_FEED_ITEMS_SQL),
    (feed_reports.extract_albums_report, feed_reports.EXTRACT_ALBUMS_SQL),
    (feed_reports.extract_artists_report, feed_reports.EXTRACT_ARTISTS_SQL),
    (feed_reports.extract_tracks_report, feed_reports.EXTRACT_TRACKS_SQL),
    (feed_reports.extract_plays_report, feed_reports.EXTRACT_PLAYS_SQL),
    (feed_reports.normalize_release_dates, feed_reports.NORMALIZE_RELEASE_DATES_SQL),
    (feed_reports.parse_play_times, feed_reports.PARSE_PLAY_TIMES_SQL),
    (feed_reports.duplicate_pages, feed_reports.DUPLICATE_PAGES_SQL),
    (feed_reports.unseen_plays, feed_reports.UNSEEN_PLAYS_SQL),
    (feed_reports.popularity_conflicts, feed_reports.POPULARITY_CONFLICTS_SQL),
    (listening_reports.listener_activity, listening_reports.LISTENER_ACTIVITY_SQL),
    (listening_reports.listening_sessions, listening_reports.LISTENING_SESSIONS_SQL),
    (listening_reports.repeat_listens, listening_reports.REPEAT_LISTENS_SQL),
    (listening_reports.listener_day_streaks, listening_reports.LISTENER_DAY_STREAKS_SQL),
    (listening_reports.next_track_transitions, listening_reports.NEXT_TRACK_TRANSITIONS_SQL),
    (listening_reports.session_track_pairs, listening_reports.SESSION_TRACK_PAIRS_SQL),
    (listening_reports.poll_interval_check, listening_reports.POLL_INTERVAL_CHECK_SQL),
    (models.track_similarity_knn_unplayed, models.UNPLAYED_NEIGHBOURS_SQL),
    (listening_reports.listener_top_tracks, listening_reports.LISTENER_TOP_TRACKS_SQL),
    (staging_reports.staged_day_summary, staging_reports.STAGED_DAY_SUMMARY_SQL),
    (staging_reports.unloaded_staged_plays, staging_reports.UNLOADED_STAGED_PLAYS_SQL),
    (staging_reports.track_popularity_drift, staging_reports.TRACK_POPULARITY_DRIFT_SQL),
    (staging_reports.verify_play_keys, staging_reports.VERIFY_PLAY_KEYS_SQL),
    (staging_reports.dedupe_staged_plays, staging_reports.DEDUPE_STAGED_PLAYS_SQL),
    (staging_reports.conform_staged_tracks, staging_reports.CONFORM_STAGED_TRACKS_SQL),
    (staging_reports.pick_track_version, staging_reports.PICK_TRACK_VERSION_SQL),
    (warehouse_reports.daily_plays, warehouse_reports.DAILY_PLAYS_SQL),
    (warehouse_reports.hourly_listening_profile, warehouse_reports.HOURLY_LISTENING_PROFILE_SQL),
    (warehouse_reports.rolling_7day_plays, warehouse_reports.ROLLING_7DAY_PLAYS_SQL),
    (warehouse_reports.hot_track_share_daily, warehouse_reports.HOT_TRACK_SHARE_DAILY_SQL),
    (warehouse_reports.new_track_discoveries, warehouse_reports.NEW_TRACK_DISCOVERIES_SQL),
    (warehouse_reports.top_tracks, warehouse_reports.TOP_TRACKS_SQL),
    (warehouse_reports.top_albums, warehouse_reports.TOP_ALBUMS_SQL),
    (warehouse_reports.top_artists_by_month, warehouse_reports.TOP_ARTISTS_BY_MONTH_SQL),
    (warehouse_reports.track_play_stats, warehouse_reports.TRACK_PLAY_STATS_SQL),
    (warehouse_reports.artist_reach, warehouse_reports.ARTIST_REACH_SQL),
    (warehouse_reports.release_decade_plays, warehouse_reports.RELEASE_DECADE_PLAYS_SQL),
    (warehouse_reports.album_type_share, warehouse_reports.ALBUM_TYPE_SHARE_SQL),
    (warehouse_reports.daily_listening_minutes, warehouse_reports.DAILY_LISTENING_MINUTES_SQL),
    (warehouse_reports.daily_mood, warehouse_reports.DAILY_MOOD_SQL),
    (warehouse_reports.tempo_bands, warehouse_reports.TEMPO_BANDS_SQL),
    (warehouse_reports.popularity_bands, warehouse_reports.POPULARITY_BANDS_SQL),
    (warehouse_reports.artist_feature_profile, warehouse_reports.ARTIST_FEATURE_PROFILE_SQL),
    (warehouse_reports.warehouse_key_audit, warehouse_reports.WAREHOUSE_KEY_AUDIT_SQL),
    (warehouse_reports.orphan_fact_keys, warehouse_reports.ORPHAN_FACT_KEYS_SQL),
    (warehouse_reports.release_uptake, warehouse_reports.RELEASE_UPTAKE_SQL),
    (approx_reports.approx_heavy_hitter_tracks, approx_reports.APPROX_HEAVY_HITTER_TRACKS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_small_tables(spark, small_dir, query, sql):
    assert same(query(spark, small_dir).toPandas(), duck(small_dir, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, odd_dir, query, sql):
    assert same(query(spark, odd_dir).toPandas(), duck(odd_dir, sql))
