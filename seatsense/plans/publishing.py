"""Tables published together at a fixed place, where analysts and later jobs read them.

Every run writes its tables to a folder of its own and then commits them as one version. Readers always
see the tables of the last committed version; a run that fails, at whatever point, leaves that one current.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatsense.functions.labels import NULL_AGE_LABEL, NULL_GENDER_LABEL, normalize_age_label, normalize_gender_label
from seatsense.operators.bookings import is_successful
from seatsense.operators.changes import merge_reservation_changes, merge_slot_updates, unknown_slot_updates
from seatsense.operators.lookups import look_up
from seatsense.plans.incremental import VersionedState


def publish_tables(spark: SparkSession, root: str, build: Callable[[Callable[[str, DataFrame], DataFrame]], None]) -> int:
    """Publish the tables that ``build`` writes as the next version under ``root``; returns its number.

    ``build`` is given a function that writes a table under a name and returns it as written, so that later tables
    can be made from earlier ones. If another run has published the same version meanwhile, this one fails.
    """
    state = VersionedState(spark, root)
    latest = state.latest()
    version, attempt = 0 if latest is None else latest + 1, state.new_attempt()

    def write(name: str, table: DataFrame) -> DataFrame:
        state.write(version, name, table, attempt)
        return spark.read.schema(table.schema).parquet(state.path(version, name, attempt))

    build(write)
    state.commit(version, None, attempt)
    return version


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A table of the version that is current under ``root``."""
    state = VersionedState(spark, root)
    latest = state.latest()
    if latest is None:
        raise FileNotFoundError(f"nothing is published under {root}")
    return state.read(latest, table)


def labelled_bookings(bookings: DataFrame, slots: DataFrame, users: DataFrame) -> DataFrame:
    """Every booking with its slot's venue, status and seats and its guest's standard labels.

    What a booking's slot or guest doesn't tell is NULL, or the labels' own word for it. The walk-in account,
    and bookings without a slot or guest, may hold a large share of the rows.
    """
    slots = slots.select("slot_id", "venue_id", F.col("status").alias("slot_status"), "remaining_capacity")
    users = users.select("user_id", normalize_age_label(F.col("age_group")).alias("age_label"),
                         normalize_gender_label(F.col("gender")).alias("gender_label"))
    rows = look_up(look_up(bookings, slots, "slot_id", "reservation_id"), users, "user_id", "reservation_id")
    return rows.select("reservation_id", "user_id", "slot_id", "venue_id", "reservation_date", "party_size", "status",
                       F.coalesce(is_successful(F.col("status")), F.lit(False)).alias("successful"), "slot_status", "remaining_capacity",
                       F.coalesce("age_label", F.lit(NULL_AGE_LABEL)).alias("age_label"),
                       F.coalesce("gender_label", F.lit(NULL_GENDER_LABEL)).alias("gender_label"))


def publish_current_bookings(spark: SparkSession, slots: DataFrame, reservations: DataFrame, users: DataFrame,
                             changes: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Apply both change logs and publish ``bookings``, ``slots``, ``unknown_slot_updates`` and ``current_bookings``.

    Returns ``current_bookings`` as it is read from the published place.
    """
    def build(write: Callable[[str, DataFrame], DataFrame]) -> None:
        merged = merge_slot_updates(slots, updates).join(slots.select("slot_id", "venue_id"), "slot_id")
        current = write("bookings", merge_reservation_changes(reservations, changes))
        open_slots = write("slots", merged)
        write("unknown_slot_updates", unknown_slot_updates(slots, updates))
        write("current_bookings", labelled_bookings(current, open_slots, users))

    publish_tables(spark, root, build)
    return read_published(spark, root, "current_bookings")
