"""Every job of the library as a function of (spark, folder).

``folder`` holds the raw tables as ``<name>.parquet``.  Each function reads
what it needs with the declared schemas and returns the result as a lazy
DataFrame (jobs that must materialise statistics first run those small jobs
before returning).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.plans import (approx, clusters, history, ingest, metrics, quality, reports,
                            returning)
from wayfarer.session import scratch_path, stage
from wayfarer.streaming import perks as perk_streams
from wayfarer.streaming import sessions as streams
from wayfarer.plans.features import user_features as _user_features
from wayfarer.plans.light_users import assign_light_users as _assign_light_users
from wayfarer.plans.light_users import store_run
from wayfarer.plans.segmentation import Segmentation
from wayfarer.sources.tables import load_tables, read_table


def _seg(spark: SparkSession, folder: str) -> Segmentation:
    return Segmentation(load_tables(spark, folder))


# --- segmentation -----------------------------------------------------------

def segment_users(spark: SparkSession, folder: str) -> DataFrame:
    """The perk assigned to every active user, ordered by user_id."""
    return _seg(spark, folder).segments.orderBy(F.col("user_id").asc_nulls_last())


def user_features(spark: SparkSession, folder: str) -> DataFrame:
    """The seventeen behaviour features of every active user."""
    return _user_features(load_tables(spark, folder))


def masked_features(spark: SparkSession, folder: str) -> DataFrame:
    """User features with interquartile outliers blanked cell by cell."""
    return _seg(spark, folder).masked


def perk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Five perk scores and five global ranks per active user."""
    return _seg(spark, folder).perk_scores


def affinity_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.affinity_ranks(_seg(spark, folder))


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_sizes(_seg(spark, folder))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_profile(_seg(spark, folder))


def segment_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Members and mean behaviour features of each perk segment."""
    return reports.segment_feature_profile(_seg(spark, folder))


def segment_detail(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_detail(_seg(spark, folder))


def feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.feature_quartiles(_seg(spark, folder))


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.outlier_counts(_seg(spark, folder))


def score_checked_bag(spark: SparkSession, folder: str) -> DataFrame:
    return _seg(spark, folder).scores.select("user_id", "avg_luggage_per_user",
                                             "free_checkedbag_rank")


def score_meal(spark: SparkSession, folder: str) -> DataFrame:
    return _seg(spark, folder).scores.select("user_id", "long_crowdy_index", "free_meal_rank")


def score_hotel_night(spark: SparkSession, folder: str) -> DataFrame:
    return _seg(spark, folder).scores.select("user_id", "scaled_max_distance",
                                             "free_hotel_night_rank")


def score_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return _seg(spark, folder).scores.select("user_id", "scaled_num_trips", "free_cancel_index",
                                             "free_cancel_rank")


def score_bargain(spark: SparkSession, folder: str) -> DataFrame:
    return _seg(spark, folder).scores.select("user_id", "ads_scaled", "bargain_hunter_index",
                                             "exclusive_discount_rank")


def rank_tie_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_tie_blocks(_seg(spark, folder))


def top_users_per_perk(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_users_per_perk(_seg(spark, folder))


def perk_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.perk_score_summary(_seg(spark, folder))


def segment_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.segment_by_country(Segmentation(t), t.users)


def campaign_audience(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return reports.campaign_audience(Segmentation(t), t.users)


def segment_changes_between_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_changes_between_cutoffs(load_tables(spark, folder))


def segment_run_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_run_report(load_tables(spark, folder))


# --- per-user metrics and table views ----------------------------------------

def active_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.active_cohort(load_tables(spark, folder))


def sessions_since_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.sessions_since_cutoff(load_tables(spark, folder))


def session_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.session_bookings(load_tables(spark, folder))


def sessions_with_home(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.sessions_with_home(load_tables(spark, folder))


def user_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.user_trip_counts(load_tables(spark, folder))


def user_booking_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.user_booking_counts(load_tables(spark, folder))


def user_behaviour_shares(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.user_behaviour_shares(load_tables(spark, folder))


def user_mean_discounts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.user_mean_discounts(load_tables(spark, folder))


def user_mean_session_time(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.user_mean_session_time(load_tables(spark, folder))


def user_max_distance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.user_max_distance(load_tables(spark, folder))


def user_dollars_saved_per_km(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.user_dollars_saved_per_km(load_tables(spark, folder))


def user_mean_scaled_usage(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.user_mean_scaled_usage(load_tables(spark, folder))


def user_scaled_spend(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.user_scaled_spend(load_tables(spark, folder))


def trip_count_rank(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trip_count_rank(load_tables(spark, folder))


def cohort_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.cohort_threshold_sweep(load_tables(spark, folder))


def table_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.table_bounds(load_tables(spark, folder))


def trip_distance(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.trip_distance(load_tables(spark, folder))


def scaled_flight_values(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scaled_flight_values(load_tables(spark, folder))


def hotel_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.hotel_price_outliers(load_tables(spark, folder))


# --- activity -----------------------------------------------------------------


# --- data quality ---------------------------------------------------------------

def session_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return quality.session_quarantine(load_tables(spark, folder))


def session_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.session_duplicates(read_table(spark, folder, "sessions"))


def conflicting_session_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_session_ids(read_table(spark, folder, "sessions"))


def dedup_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedup_sessions(read_table(spark, folder, "sessions"))


def orphan_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_bookings(load_tables(spark, folder))


def duplicate_trip_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_trip_bookings(load_tables(spark, folder))


def sessions_unknown_user(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sessions_unknown_user(load_tables(spark, folder))


def trips_without_booking(spark: SparkSession, folder: str) -> DataFrame:
    return quality.trips_without_booking(load_tables(spark, folder))


def booking_flag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.booking_flag_mismatch(load_tables(spark, folder))


def hotel_stay_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hotel_stay_anomalies(read_table(spark, folder, "hotels"))


# --- ingest and history ------------------------------------------------------------

def ingest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_sessions(load_tables(spark, folder))


def ingest_hotels(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_hotels(read_table(spark, folder, "hotels"))


def ingest_flights(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_flights(read_table(spark, folder, "flights"))


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_users(read_table(spark, folder, "users"))


def monthly_segment_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return history.monthly_segment_snapshots(load_tables(spark, folder))


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    snaps = stage(history.monthly_segment_snapshots(load_tables(spark, folder)))
    return history.segment_history(snaps)


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    snaps = stage(history.monthly_segment_snapshots(load_tables(spark, folder)))
    return history.segment_transitions(snaps)


# --- approximate variants -------------------------------------------------------------

def approx_feature_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_feature_quartiles(_seg(spark, folder))


def approx_segment_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_segment_users(load_tables(spark, folder))


def approx_daily_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_users(read_table(spark, folder, "sessions"))


def approx_top_destinations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_destinations(read_table(spark, folder, "flights"))


# --- streaming: run the stream over the folder's sessions to completion ---------------

def _session_stream(spark: SparkSession, folder: str) -> DataFrame:
    # the pattern finds the table both as one file and as a folder of part files
    return streams.session_stream(spark, f"{folder}/session[s].parquet")


def stream_session_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "stream-ingest")
    streams.run_ingest(_session_stream(spark, folder), read_table(spark, folder, "users"),
                       out, f"{out}/_checkpoint")
    return streams.ingested_sessions(spark, out)


def stream_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "stream-user-activity")
    streams.run_user_activity(_session_stream(spark, folder), out, f"{out}/_checkpoint")
    return streams.user_activity_table(spark, out)


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "stream-daily-activity")
    streams.run_daily_activity(_session_stream(spark, folder), out, f"{out}/_checkpoint")
    return streams.daily_activity_table(spark, out)


def stream_active_cohort(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "stream-active-cohort")
    streams.run_active_cohort(_session_stream(spark, folder), read_table(spark, folder, "hotels"),
                              read_table(spark, folder, "flights"), out, f"{out}/_checkpoint")
    return streams.active_cohort_table(spark, out)


def segment_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each perk's members who keep it at the next month end."""
    snaps = stage(history.monthly_segment_snapshots(load_tables(spark, folder)))
    return history.segment_stability(snaps)


def perk_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Exact quartiles of each perk score at every month-end snapshot."""
    return history.perk_score_drift(load_tables(spark, folder))


def segment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Later behaviour of the members that each perk segment had in mid-2023."""
    return reports.segment_backtest(load_tables(spark, folder))


def return_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each earlier user comes back after June 2023 began."""
    return returning.predict_returns(returning.past_behaviour(
        *[read_table(spark, folder, n) for n in ("sessions", "users")]))


def return_prediction_error(spark: SparkSession, folder: str) -> DataFrame:
    """Squared error of ``return_prediction`` on the users set aside, beside a constant's."""
    return returning.prediction_error(return_prediction(spark, folder))


def behaviour_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Natural groups of the active users by perk scores, beside their segment."""
    seg = _seg(spark, folder)
    return clusters.behaviour_clusters(seg.perk_scores, seg.segments)


def assign_light_users(spark: SparkSession, folder: str) -> DataFrame:
    """A perk for every user below the activity threshold, by a stored run's active users."""
    tables, run = load_tables(spark, folder), scratch_path(spark, "segmentation-run")
    store_run(Segmentation(tables), run)
    return _assign_light_users(tables, run)


def stream_session_perks(spark: SparkSession, folder: str) -> DataFrame:
    """The perk to show in every incoming session, from the last month-end snapshot before it."""
    out, snapshots = scratch_path(spark, "stream-perks"), scratch_path(spark, "snapshots")
    history.monthly_segment_snapshots(load_tables(spark, folder)).write.partitionBy("month").parquet(snapshots)
    perk_streams.run_session_perks(_session_stream(spark, folder), snapshots, out, f"{out}/_checkpoint")
    return perk_streams.session_perks_table(spark, out)
