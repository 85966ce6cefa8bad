"""Runnable reports and jobs: each function reads a folder of source tables and
returns its result as a DataFrame.

``source_dir`` holds the Parquet tables ``log_events`` (typed activity-log
records), ``song_catalog`` (typed catalog records), ``log_lines`` (raw log
lines), ``song_files`` (raw song documents) and ``log_json_paths`` (the log's
field list). The report logic lives in :mod:`playmart.plans`; these functions
only wire the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart import warehouse
from playmart.operators.keys import with_dense_ids
from playmart.operators.quality import require_not_null
from playmart.plans import (activity, deliveries, erasure, graphs, maintenance, matching, models, payouts,
                            recordings, related, sessions, star)
from playmart.schemas import SONGPLAYS
from playmart.session import scratch_path
from playmart.sources import raw_json
from playmart.sources.staging import staged_events, staged_songs
from playmart.sources.tables import (log_events, log_json_paths, log_lines, song_catalog,
                                     song_files, staged_inputs)
from playmart.warehouse import Warehouse

def _log(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_events(spark, source_dir)


# -- activity log reports ------------------------------------------------------

def daily_plays_and_listeners(spark, source_dir):
    return activity.daily_plays_and_listeners(_log(spark, source_dir))


def page_counts_daily(spark, source_dir):
    return activity.page_counts_daily(_log(spark, source_dir))


def paid_share_daily(spark, source_dir):
    return activity.paid_share_daily(_log(spark, source_dir))


def error_rate_daily(spark, source_dir):
    return activity.error_rate_daily(_log(spark, source_dir))


def plays_by_gender_level(spark, source_dir):
    return activity.plays_by_gender_level(_log(spark, source_dir))


def plays_by_platform(spark, source_dir):
    return activity.plays_by_platform(_log(spark, source_dir))


def plays_by_state(spark, source_dir):
    return activity.plays_by_state(_log(spark, source_dir))


def user_listening_summary(spark, source_dir):
    return activity.user_listening_summary(_log(spark, source_dir))


def advert_exposure_free_users(spark, source_dir):
    return activity.advert_exposure_free_users(_log(spark, source_dir))


def late_arrivals_report(spark, source_dir):
    return activity.late_arrivals_report(_log(spark, source_dir))


def log_column_profile(spark, source_dir):
    return activity.log_column_profile(_log(spark, source_dir))


def daily_active_users(spark, source_dir):
    return activity.daily_active_users(_log(spark, source_dir))


def new_registrations_daily(spark, source_dir):
    return activity.new_registrations_daily(_log(spark, source_dir))


def weekly_retention_cohorts(spark, source_dir):
    return activity.weekly_retention_cohorts(_log(spark, source_dir))


def listening_streaks(spark, source_dir):
    return activity.listening_streaks(_log(spark, source_dir))


def churned_users(spark, source_dir):
    return activity.churned_users(_log(spark, source_dir))


def free_to_paid_conversions(spark, source_dir):
    return activity.free_to_paid_conversions(_log(spark, source_dir))


def upgrade_funnel(spark, source_dir):
    return activity.upgrade_funnel(_log(spark, source_dir))


def approx_distinct_listeners_daily(spark, source_dir):
    return activity.approx_distinct_listeners_daily(_log(spark, source_dir))


def approx_listeners_per_artist(spark, source_dir):
    return activity.approx_listeners_per_artist(_log(spark, source_dir))


def approx_top_songs(spark, source_dir, k: int = 20):
    return activity.approx_top_songs(_log(spark, source_dir), k)


def approx_play_length_quantiles(spark, source_dir):
    return activity.approx_play_length_quantiles(_log(spark, source_dir))


def sample_plays_by_day(spark, source_dir, fraction: float = 0.01, seed: int = 42):
    return activity.sample_plays(_log(spark, source_dir), fraction, seed)


# -- catalog and match reports ----------------------------------------------------

def _log_and_catalog(spark, source_dir):
    return log_events(spark, source_dir), song_catalog(spark, source_dir)


def artist_profile_conflicts(spark, source_dir):
    return matching.artist_profile_conflicts(song_catalog(spark, source_dir))


def song_id_conflicts(spark, source_dir):
    return matching.song_id_conflicts(song_catalog(spark, source_dir))


def catalog_match_rate_daily(spark, source_dir):
    return matching.catalog_match_rate_daily(*_log_and_catalog(spark, source_dir))


def unmatched_plays(spark, source_dir):
    return matching.unmatched_plays(*_log_and_catalog(spark, source_dir))


def normalized_song_match(spark, source_dir):
    return matching.normalized_song_match(*_log_and_catalog(spark, source_dir))


def plays_by_release_decade(spark, source_dir):
    return matching.plays_by_release_decade(*_log_and_catalog(spark, source_dir))


def plays_by_artist_geo_cell(spark, source_dir):
    return matching.plays_by_artist_geo_cell(*_log_and_catalog(spark, source_dir))


def plays_by_weekday_hour(spark, source_dir):
    return matching.plays_by_weekday_hour(*_log_and_catalog(spark, source_dir))


def top_songs_per_day(spark, source_dir, k: int = 10):
    return matching.top_songs_per_day(*_log_and_catalog(spark, source_dir), k=k)


def top_artists_per_location(spark, source_dir, k: int = 5):
    return matching.top_artists_per_location(*_log_and_catalog(spark, source_dir), k=k)


def artist_weekly_trend(spark, source_dir):
    return matching.artist_weekly_trend(*_log_and_catalog(spark, source_dir))


# -- sessions, sequences and record identity -------------------------------------------

def duplicate_events_report(spark, source_dir):
    return sessions.duplicate_events_report(_log(spark, source_dir))


def dedupe_log_events(spark, source_dir):
    return sessions.dedupe_log_events(_log(spark, source_dir))


def session_summary(spark, source_dir):
    return sessions.session_summary(_log(spark, source_dir))


def approx_session_length_quantiles(spark, source_dir):
    return sessions.approx_session_length_quantiles(_log(spark, source_dir))


def inactivity_sessions(spark, source_dir):
    return sessions.inactivity_sessions(_log(spark, source_dir))


def peak_concurrent_sessions(spark, source_dir):
    return sessions.peak_concurrent_sessions(_log(spark, source_dir))


def suspected_bot_users(spark, source_dir):
    return sessions.suspected_bot_users(_log(spark, source_dir))


def song_transitions(spark, source_dir):
    return sessions.song_transitions(_log(spark, source_dir))


def thumbs_feedback_by_song(spark, source_dir):
    return sessions.thumbs_feedback_by_song(_log(spark, source_dir))


def users_level_history(spark, source_dir):
    return sessions.users_level_history(_log(spark, source_dir))


def repeat_listens(spark, source_dir, n: int = 3):
    return sessions.repeat_listens(_log(spark, source_dir), n)


# -- catalog matches, one row per play or recording ----------------------------------

def enriched_plays(spark, source_dir):
    return recordings.enriched_plays(_log(spark, source_dir), song_catalog(spark, source_dir))


def catalog_recordings(spark, source_dir):
    return recordings.catalog_recordings(song_catalog(spark, source_dir))


def artist_payout_shares_monthly(spark, source_dir):
    return payouts.artist_payout_shares_monthly(_log(spark, source_dir))


def similar_artists_by_listeners(spark, source_dir):
    return related.similar_artists_by_listeners(_log(spark, source_dir))


# -- raw text: audit, key profile, quarantine staging ----------------------------------

def daily_load_audit(spark, source_dir):
    return raw_json.load_audit(log_lines(spark, source_dir), log_json_paths(spark, source_dir))


def log_key_profile(spark, source_dir):
    return raw_json.key_profile(log_lines(spark, source_dir), log_json_paths(spark, source_dir))


def stage_log_lines_with_quarantine(spark, source_dir):
    wh = Warehouse.scratch(spark, "log-lines")
    return warehouse.stage_log_lines_with_quarantine(
        wh, log_lines(spark, source_dir), log_json_paths(spark, source_dir))


def stage_song_files_with_quarantine(spark, source_dir):
    wh = Warehouse.scratch(spark, "song-files")
    return warehouse.stage_song_files_with_quarantine(wh, song_files(spark, source_dir))


# -- warehouse maintenance: export, daily append, merges ----------------------------------

def export_songplays_partitioned(spark, source_dir):
    """Export the fact by year and month of start_time, then read the export back."""
    events, songs = staged_inputs(spark, source_dir)
    path = scratch_path(spark, "songplays-export")
    maintenance.export_partitioned(star.songplays(events, songs), path)
    return maintenance.read_export(spark, path)


def incremental_songplays_daily(spark, source_dir, day: str = "2018-11-15"):
    """Build the fact from files delivered before ``day``, then append that day's plays."""
    log = log_events(spark, source_dir)
    songs = staged_songs(song_catalog(spark, source_dir))
    d = F.lit(day).cast("date")
    wh = Warehouse.scratch(spark, "songplays-daily")
    before = maintenance.songplays_for_file_dates(log, songs, lambda fd: fd < d)
    checked = require_not_null(before, SONGPLAYS.required, "songplays")
    wh.write("songplays", with_dense_ids(checked, "songplay_id").select(*SONGPLAYS.columns))
    new_rows = maintenance.songplays_for_file_dates(log, songs, lambda fd: fd == d)
    wh.write("songplays", maintenance.append_songplays(wh.table("songplays"), new_rows), "append")
    return wh.table("songplays")


def incremental_catalog_load(spark, source_dir, parts: int = 3):
    """Load the events, then the song files in ``parts`` deliveries; the fact grows with each."""
    wh = Warehouse.scratch(spark, "deliveries")
    wh.write("staging_events", staged_events(log_events(spark, source_dir)))
    catalog = song_catalog(spark, source_dir)
    part = F.pmod(F.xxhash64("source_file"), F.lit(parts))
    for i in range(parts):
        deliveries.load_song_delivery(wh, catalog.where(part == i))
    return wh.table("songplays")


def erase_user_data(spark, source_dir):
    """Load the events, the fact and the users, then erase everyone who confirmed to leave."""
    events, songs = staged_inputs(spark, source_dir)
    wh = Warehouse.scratch(spark, "erasure")
    wh.write("staging_events", events)
    wh.write("songplays", star.songplays(wh.table("staging_events"), songs))
    wh.write("users", star.users(wh.table("staging_events")))
    return erasure.erase_users(wh, erasure.cancelled_users(wh.table("staging_events")))


def merge_users_latest(spark, source_dir):
    """Merge each delivery day's records into a users table, in file-date order."""
    changes = maintenance.upsert_by_delivery(log_events(spark, source_dir), maintenance.latest_user_rows,
                                             scratch_path(spark, "users-latest"))
    return maintenance.latest_users(changes).drop("last_item")


def upsert_events_by_event_key(spark, source_dir):
    """Merge each delivery day's records into an event table keyed by (session, item)."""
    changes = maintenance.upsert_by_delivery(log_events(spark, source_dir), maintenance.events_by_key,
                                             scratch_path(spark, "events-by-key"))
    return maintenance.events_by_key(changes)


# -- listening-flow graphs ----------------------------------------------------------------

def artist_transition_components(spark, source_dir):
    return graphs.artist_transition_components(_log(spark, source_dir))


def song_transition_pagerank(spark, source_dir):
    return graphs.song_transition_pagerank(_log(spark, source_dir))


# -- listener models --------------------------------------------------------------------

def churn_prediction_model(spark, source_dir):
    """Churn risk per current user, with the model's held-out area under the ROC curve."""
    scores, auc = models.churn_scores(_log(spark, source_dir))
    return scores.withColumn("heldout_auc", F.lit(auc))


def upgrade_propensity_model(spark, source_dir):
    """Upgrade score per user now on the free level, with the held-out ROC area."""
    scores, auc = models.upgrade_scores(_log(spark, source_dir))
    return scores.withColumn("heldout_auc", F.lit(auc))


def listener_taste_clusters(spark, source_dir, k: int = 8):
    return models.taste_clusters(_log(spark, source_dir), k=k)


def song_recommendations(spark, source_dir, n: int = 10):
    events, songs = staged_inputs(spark, source_dir)
    return models.recommend_songs(star.songplay_rows(events, songs), n=n)
