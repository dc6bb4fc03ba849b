"""Runnable jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the tables as ``<name>.parquet``. Jobs that
write tables (deduplicated exports, quarantines, merged tables, snapshots)
write under the session's shared work folder (``spark.checkpoint.dir``, see
:func:`seatsense.session.work_dir`) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.operators import (alternatives, audit, bookings, changes, cohorts, comparables, customers, demand, disclosure, estimates,
                                 models, overlaps, quality, suggestions, waiting)
from seatsense.plans import figures, incremental, publishing, report, snapshots
from seatsense.plans.report import BOOKING_COLUMNS, SLOT_COLUMNS, USER_COLUMNS, full_report
from seatsense.session import work_path
from seatsense.sources.schemas import TABLES
from seatsense.sources.sinks import new_run_path, write_table
from seatsense.sources.tables import read_table

# Reports built by the jobs are stamped as of the first moment after the booking span.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)

DEMAND_COLUMNS = ["slot_id", "venue_id", *SLOT_COLUMNS]


def _slots(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, source_dir, "reservation_slots", columns or DEMAND_COLUMNS)


def _bookings(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, source_dir, "reservations", columns)


def _users(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, source_dir, "users", columns)


def _changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "reservation_changes")


def _updates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "slot_updates")


def _source_key(source_dir: str) -> str:
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _new_table(spark: SparkSession, name: str, source_dir: str) -> str:
    """A fresh folder for this run's copy of table ``name`` (earlier runs' copies stay as they are)."""
    return new_run_path(_out(spark, name, source_dir))


def _out(spark: SparkSession, name: str, source_dir: str | None = None) -> str:
    """Output location of a job; jobs over different source folders never share one."""
    if source_dir is None:
        return work_path(spark, "seatsense", name)
    return work_path(spark, "seatsense", _source_key(source_dir), name)


# Slot demand -----------------------------------------------------------------

def slot_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-slot occupancy, sold-out flag, minutes to sell out and speed."""
    return demand.slot_metrics(_slots(spark, source_dir))


def time_slot_preference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand by slot start time."""
    return demand.time_slot_preference(_slots(spark, source_dir, SLOT_COLUMNS))


def weekday_preference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand by weekday, Monday first."""
    return demand.weekday_preference(_slots(spark, source_dir, SLOT_COLUMNS))


def demand_by_venue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand per venue."""
    return demand.demand_by_venue(_slots(spark, source_dir))


def monthly_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand and seats per month of slot date."""
    return demand.monthly_demand(_slots(spark, source_dir))


def demand_by_weekday_and_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand heat map by weekday and slot time."""
    return demand.demand_by_weekday_and_time(_slots(spark, source_dir))


def demand_by_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand per slot date."""
    return demand.demand_by_date(_slots(spark, source_dir))


def report_by_venue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time and weekday sections of the report per venue."""
    return demand.report_by_venue(_slots(spark, source_dir))


def alternative_slots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nearest open slot for every sold-out one."""
    return alternatives.alternative_slots(_slots(spark, source_dir))


def venue_comparables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All venues with a comparable demand profile, most similar first."""
    return comparables.venue_comparables(_slots(spark, source_dir))


def sellout_minutes_histogram_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold-out slots per hour bucket of minutes to sell out."""
    return demand.sellout_minutes_histogram(_slots(spark, source_dir))


def sold_out_status_mismatch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Slots whose status and seats disagree about selling out."""
    return demand.sold_out_status_mismatch(_slots(spark, source_dir))


def top_sold_out_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 dates with the most sold-out slots."""
    return demand.top_sold_out_days(_slots(spark, source_dir))


def validate_slots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag untrustworthy slots; write clean and quarantined slots.

    One write, partitioned by ``valid``: ``valid=true`` is the clean table and
    ``valid=false`` the quarantine with its reasons.
    """
    flagged = quality.flag_slots(_slots(spark, source_dir, None))
    written = write_table(flagged, _new_table(spark, "slots_checked", source_dir), partition_by=["valid"])
    return written.select("slot_id", F.col("valid").cast("boolean").alias("valid"), "reason")


# Bookings ---------------------------------------------------------------------

def filter_successful_bookings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful bookings, all columns."""
    return bookings.filter_successful_bookings(_bookings(spark, source_dir))


def dedupe_reservations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the booking table with repeated deliveries removed; return it."""
    deduped = bookings.dedupe_bookings(_bookings(spark, source_dir))
    return write_table(deduped, _new_table(spark, "reservations_deduped", source_dir))


def monthly_visitors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitors per month."""
    return bookings.monthly_visitors(_bookings(spark, source_dir, BOOKING_COLUMNS))


def party_size_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful bookings per party size."""
    return bookings.party_size_distribution(_bookings(spark, source_dir, BOOKING_COLUMNS))


def avg_party_size_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean party size of successful bookings."""
    return bookings.avg_party_size(_bookings(spark, source_dir, BOOKING_COLUMNS))


def top_party_size_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent party size."""
    return bookings.top_party_size(_bookings(spark, source_dir, BOOKING_COLUMNS))


def monthly_party_size_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings and visitors per month and party size."""
    return bookings.monthly_party_size_matrix(_bookings(spark, source_dir, BOOKING_COLUMNS))


def status_share_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking outcome mix per month."""
    return bookings.status_share_by_month(_bookings(spark, source_dir, BOOKING_COLUMNS))


def cumulative_visitors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running visitor totals by month."""
    return bookings.cumulative_visitors(_bookings(spark, source_dir, BOOKING_COLUMNS))


def booking_lead_time_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings per lead time in days."""
    return bookings.booking_lead_time_distribution(
        _bookings(spark, source_dir, ["reservation_date", "created_at", "status"]))


def guest_retention_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Guests who return, by the month of their first visit."""
    return cohorts.guest_retention_cohorts(_bookings(spark, source_dir, ["user_id", "reservation_date", "status"]))


def double_booked_guests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of current bookings of one guest that overlap in time."""
    current = changes.merge_reservation_changes(_bookings(spark, source_dir), _changes(spark, source_dir), ("reservation_time",))
    return overlaps.double_booked_guests(current)


def pending_booking_decisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pending bookings the free seats of their slots can take."""
    current = changes.merge_reservation_changes(_bookings(spark, source_dir), _changes(spark, source_dir), ("created_at",))
    slots = changes.merge_slot_updates(_slots(spark, source_dir, changes.MERGED_SLOT_COLUMNS), _updates(spark, source_dir))
    return waiting.pending_booking_decisions(current, slots)


def publishable_visitor_statistics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visitor figures by venue, month, age and gender that rest on at least five guests."""
    columns = ["reservation_id", "user_id", "slot_id", "reservation_date", "party_size", "status"]
    return disclosure.publishable_visitor_statistics(
        _bookings(spark, source_dir, columns), _slots(spark, source_dir, ["slot_id", "venue_id"]),
        _users(spark, source_dir, ["user_id", "age_group", "gender"]))


def venue_suggestions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five venues for every guest that guests of their own venues visit."""
    return suggestions.venue_suggestions(_bookings(spark, source_dir, ["user_id", "slot_id", "status"]),
                                         _slots(spark, source_dir, ["slot_id", "venue_id"]))


def top_users_by_visits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 100 users with the most visitors."""
    return bookings.top_users_by_visits(
        _bookings(spark, source_dir, ["user_id", "party_size", "status"]))


def category_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of bookings per raw status label."""
    return bookings.category_share(_bookings(spark, source_dir, ["status"]), "status")


def validate_reservations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag unusable booking rows; write clean rows and the quarantine.

    One write partitioned by ``valid``: ``valid=true`` is the clean table and
    ``valid=false`` the quarantine with its reasons.
    """
    flagged = quality.flag_reservations(_bookings(spark, source_dir))
    written = write_table(flagged, _new_table(spark, "reservations_checked", source_dir), partition_by=["valid"])
    return written.select("reservation_id", F.col("valid").cast("boolean").alias("valid"), "reason")


def slot_capacity_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booked seats against seats slots report as taken."""
    return quality.slot_capacity_reconciliation(
        _slots(spark, source_dir, ["slot_id", "max_capacity", "remaining_capacity"]),
        _bookings(spark, source_dir, ["reservation_id", "slot_id", "party_size", "status"]))


# Customers --------------------------------------------------------------------

def age_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users per standard age label."""
    return customers.age_distribution(_users(spark, source_dir, USER_COLUMNS))


def gender_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users per standard gender label."""
    return customers.gender_distribution(_users(spark, source_dir, USER_COLUMNS))


def gender_share_pivot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Female and male shares."""
    return customers.gender_share_pivot(_users(spark, source_dir, USER_COLUMNS))


def top_age_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leading age label."""
    return customers.top_age_group(_users(spark, source_dir, USER_COLUMNS))


def customer_insight_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The summary sentence."""
    return report.customer_insight(_users(spark, source_dir, USER_COLUMNS),
                                   _bookings(spark, source_dir, BOOKING_COLUMNS))


def customer_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer section as one row."""
    return report.customer_report(_users(spark, source_dir, USER_COLUMNS),
                                  _bookings(spark, source_dir, BOOKING_COLUMNS))


def visitor_report_by_venue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer section for every venue, from its own bookings."""
    return report.visitor_report_by_venue(
        _bookings(spark, source_dir, ["user_id", "slot_id", "party_size", "status"]),
        _slots(spark, source_dir, ["slot_id", "venue_id"]), _users(spark, source_dir, ["user_id", "age_group", "gender"]))


def normalize_age_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's standard age label."""
    return customers.normalize_age_labels(_users(spark, source_dir, ["user_id", "age_group"]))


def normalize_gender_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every user's standard gender label."""
    return customers.normalize_gender_labels(_users(spark, source_dir, ["user_id", "gender"]))


def clean_double_column_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age labels coerced to doubles."""
    return customers.clean_double_column(_users(spark, source_dir, ["user_id", "age_group"]))


def clean_integer_column_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age labels coerced to integers."""
    return customers.clean_integer_column(_users(spark, source_dir, ["user_id", "age_group"]))


def label_vocabulary_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw label spellings, their standard labels and user counts."""
    return customers.label_vocabulary_audit(_users(spark, source_dir, USER_COLUMNS))


def age_gender_cross_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users per standard (age, gender) pair."""
    return customers.age_gender_cross_share(_users(spark, source_dir, USER_COLUMNS))


def visitor_channel_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of successful bookings by the booker's sign-up channel."""
    return customers.visitor_channel_distribution(
        _bookings(spark, source_dir, ["user_id", "party_size", "status"]),
        _users(spark, source_dir, ["user_id", "signup_channel"]))


def venue_monthly_demand_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand per venue and month."""
    return demand.venue_monthly_demand(_slots(spark, source_dir))


def visitor_age_distribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of successful bookings by the booker's age label."""
    return customers.visitor_age_distribution(
        _bookings(spark, source_dir, ["user_id", "party_size", "status"]),
        _users(spark, source_dir, ["user_id", "age_group"]))


# Whole report -------------------------------------------------------------------

def full_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole report document as one row, as of :data:`DEFAULT_AS_OF`."""
    slots, books, users = snapshots.read_report_inputs(spark, source_dir)
    return full_report(slots, books, users, DEFAULT_AS_OF)


def daily_analysis_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the report snapshot for :data:`DEFAULT_AS_OF` under the work folder."""
    return snapshots.daily_analysis_snapshot(spark, source_dir, DEFAULT_AS_OF,
                                             _out(spark, "analysis", source_dir))


def report_by_venue_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every venue's document for :data:`DEFAULT_AS_OF` beside the day's snapshot."""
    return snapshots.publish_venue_documents(_slots(spark, source_dir), DEFAULT_AS_OF, _out(spark, "analysis", source_dir))


def local_report_file_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the report as one JSON file in the work folder; return its path and summary."""
    return snapshots.local_report_file(spark, source_dir, DEFAULT_AS_OF,
                                       _out(spark, "analysis_report.json", source_dir))


def snapshot_history_backfill_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the snapshots of the last seven days of the booking span."""
    end = DEFAULT_AS_OF.date() - dt.timedelta(days=1)
    return snapshots.snapshot_history_backfill(spark, source_dir, end - dt.timedelta(days=6), end,
                                               _out(spark, "analysis_backfill", source_dir))


def snapshot_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every figure of the last seven daily snapshots and its change since the day before."""
    return figures.figure_changes(snapshot_history_backfill_job(spark, source_dir))


# Loaders ----------------------------------------------------------------------

def load_reservation_slots_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slot table in its declared schema."""
    return _slots(spark, source_dir, ["slot_id", *SLOT_COLUMNS])


def load_reservations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking table in its declared schema, every delivered row."""
    return _bookings(spark, source_dir, ["reservation_id", "user_id", "slot_id", "reservation_date",
                                         "party_size", "status", "created_at"])


def load_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user table in its declared schema, labels untouched."""
    return _users(spark, source_dir, ["user_id", "age_group", "gender"])


def source_table_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completeness of every column of the five tables, and references without a target."""
    return audit.source_table_audit({name: read_table(spark, source_dir, name) for name in TABLES})


# Change logs --------------------------------------------------------------------

def dedupe_reservation_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The booking change log without repeated deliveries."""
    return changes.dedupe_changes(_changes(spark, source_dir))


def merge_reservation_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the current booking table (export plus change log) up to date at its fixed place and return it.

    Rerunning with the same changes leaves the same rows: the winning change
    of a booking does not depend on how often it is applied. Until the new table is complete, readers see the former one.
    """
    merged = changes.merge_reservation_changes(_bookings(spark, source_dir), _changes(spark, source_dir))
    place = _out(spark, "bookings_merged", source_dir)
    publishing.publish_tables(spark, place, lambda write: write("bookings", merged))
    return publishing.read_published(spark, place, "bookings")


def current_bookings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish current bookings with slot, venue and guest labels, and the merged tables behind them, as one version."""
    slots = _slots(spark, source_dir, ["slot_id", "venue_id", "max_capacity", "remaining_capacity", "status", "updated_at"])
    return publishing.publish_current_bookings(
        spark, slots, _bookings(spark, source_dir), _users(spark, source_dir, ["user_id", "age_group", "gender"]),
        _changes(spark, source_dir), _updates(spark, source_dir), _out(spark, "current", source_dir))


def merge_slot_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current slot table and the quarantine of unknown-slot updates."""
    slots = _slots(spark, source_dir, ["slot_id", "max_capacity", "remaining_capacity", "status",
                                        "updated_at"])
    updates = _updates(spark, source_dir)
    quarantine = changes.unknown_slot_updates(slots, updates)
    write_table(quarantine, _new_table(spark, "slot_updates_quarantine", source_dir))
    return write_table(changes.merge_slot_updates(slots, updates), _new_table(spark, "slots_current", source_dir))


def reservation_status_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status and size validity intervals per booking."""
    return changes.reservation_status_history(_changes(spark, source_dir))


def late_change_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late change arrivals per day."""
    return changes.late_change_report(_changes(spark, source_dir))


def booking_change_counts_by_op_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Changes and bookings touched per month and operation."""
    return changes.booking_change_counts_by_op(_changes(spark, source_dir))


# Estimates -----------------------------------------------------------------------

def approx_distinct_bookers_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct bookers per month."""
    return estimates.approx_distinct_bookers_by_month(
        _bookings(spark, source_dir, ["user_id", "reservation_date", "status"]))


def approx_party_size_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate party-size median and 90th percentile per month."""
    return estimates.approx_party_size_quantiles(_bookings(spark, source_dir, BOOKING_COLUMNS))


def approx_sellout_minutes_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate sell-out minute quantiles per slot time."""
    return estimates.approx_sellout_minutes_quantiles(_slots(spark, source_dir, SLOT_COLUMNS))


def approx_distinct_users_by_venue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct bookers per venue."""
    return estimates.approx_distinct_users_by_venue(
        _bookings(spark, source_dir, ["user_id", "slot_id"]), _slots(spark, source_dir, ["slot_id", "venue_id"]))


def sampled_time_slot_preference_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand by slot time from a 1% sample of slots (seed 42)."""
    return estimates.sampled_time_slot_preference(_slots(spark, source_dir, SLOT_COLUMNS))


def approx_frequent_age_labels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw age labels held by at least 1% of users."""
    return estimates.approx_frequent_age_labels(_users(spark, source_dir, ["age_group"]))


# Incremental --------------------------------------------------------------------------

def incremental_monthly_visitors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring the monthly visitor totals up to date with every change received so far.

    State is kept per source folder under the work folder; a later call only
    applies changes that arrived since the last committed run.
    """
    root = _out(spark, f"incremental_monthly-layout{incremental.STATE_LAYOUT}", source_dir)
    return incremental.run_incremental_monthly(
        spark, _bookings(spark, source_dir), _changes(spark, source_dir), root)


# Models -----------------------------------------------------------------------------------

def sellout_probability_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sell-out probability of every slot from a model trained on 80% of slots."""
    scores, _ = models.sellout_probability_model(_slots(spark, source_dir))
    return scores


def no_show_risk_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """No-show or cancellation risk of every booking."""
    scores, _ = models.no_show_risk_model(_bookings(spark, source_dir))
    return scores


def visitor_demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily visitors forecast for the 28 days after the booking history."""
    forecast, _ = models.visitor_demand_forecast(_bookings(spark, source_dir))
    return forecast


def customer_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Segment of every user by booking behaviour."""
    return models.customer_segments(_users(spark, source_dir, ["user_id"]), _bookings(spark, source_dir))


def venue_similarity_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Venues grouped by demand profile and ranked within their group."""
    return models.venue_similarity_ranking(_slots(spark, source_dir))
