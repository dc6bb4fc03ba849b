"""Change logs: deduplication, upserts, status history and arrival reports.

Both logs may deliver a change twice (identical copies) and deliver changes
late, so ``ingested_at`` order differs from ``changed_at`` order. The state of
a booking or slot is decided by the latest change by ``changed_at``, ties to
the larger id, whatever order the changes arrived in. That rule is a
``max(struct(changed_at, id, ...))`` aggregate: it is associative, ignores
copies, and combines map-side, so no per-key sort or window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsense.functions.calendar import month_label, whole_seconds_between
from seatsense.operators.bookings import dedupe_bookings
from seatsense.operators.sequences import next_in_group

DELETE = "DELETE"
# A change that arrives more than this many seconds after it happened is late.
LATE_AFTER_SECONDS = 3600

MERGED_BOOKING_COLUMNS = ["reservation_id", "user_id", "slot_id", "reservation_date",
                          "party_size", "status", "updated_at"]
MERGED_SLOT_COLUMNS = ["slot_id", "max_capacity", "remaining_capacity", "status", "updated_at"]


def is_delete(op: Column) -> Column:
    return F.upper(op) == F.lit(DELETE)


def dedupe_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` (copies are identical, so any serves)."""
    return changes.dropDuplicates(["change_id"])


def dedupe_updates(updates: DataFrame) -> DataFrame:
    """One row per ``update_id``."""
    return updates.dropDuplicates(["update_id"])


def last_booking_change(changes: DataFrame) -> DataFrame:
    """The winning change of each booking: latest ``changed_at``, ties to the larger ``change_id``."""
    return (changes.groupBy("reservation_id")
            .agg(F.max(F.struct("changed_at", "change_id", "op", "status", "party_size")).alias("last")))


def apply_booking_changes(base: DataFrame, last: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Upsert winning changes (``last_booking_change``) into one-row-per-booking ``base``, with more of its columns in ``also``.

    A DELETE removes the booking; any other change sets status and party size
    (NULL stays NULL) and ``updated_at``; a change for an unknown booking
    inserts it with its other columns NULL. Both inputs are hash-partitioned
    on ``reservation_id`` by their aggregations, so the outer join adds no
    shuffle.
    """
    b = base.select(*MERGED_BOOKING_COLUMNS, *also)
    joined = b.join(last, "reservation_id", "full_outer")
    changed = F.col("last").isNotNull()
    out = joined.where(~changed | ~is_delete(F.col("last.op")))
    return out.select(
        "reservation_id", "user_id", "slot_id", "reservation_date",
        F.when(changed, F.col("last.party_size")).otherwise(F.col("party_size")).alias("party_size"),
        F.when(changed, F.col("last.status")).otherwise(F.col("status")).alias("status"),
        F.when(changed, F.col("last.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"), *also,
    )


def merge_reservation_changes(reservations: DataFrame, changes: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Each booking's current state after applying the change log to the deduplicated export, with more of its columns in ``also``."""
    return apply_booking_changes(dedupe_bookings(reservations), last_booking_change(changes), also)


def last_slot_update(updates: DataFrame) -> DataFrame:
    """The winning update of each slot: latest ``changed_at``, ties to the larger ``update_id``."""
    return (updates.groupBy("slot_id")
            .agg(F.max(F.struct("changed_at", "update_id", "remaining_capacity", "status")).alias("last")))


def apply_slot_updates(slots: DataFrame, last: DataFrame) -> DataFrame:
    """Apply winning updates to the slot table; updates for unknown slots are ignored here."""
    s = slots.select(*MERGED_SLOT_COLUMNS)
    joined = s.join(last, "slot_id", "left")
    changed = F.col("last").isNotNull()
    return joined.select(
        "slot_id", "max_capacity",
        F.when(changed, F.col("last.remaining_capacity")).otherwise(F.col("remaining_capacity"))
        .alias("remaining_capacity"),
        F.when(changed, F.col("last.status")).otherwise(F.col("status")).alias("status"),
        F.when(changed, F.col("last.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def merge_slot_updates(slots: DataFrame, updates: DataFrame) -> DataFrame:
    """Slot table after applying seat and status updates of known slots."""
    return apply_slot_updates(slots, last_slot_update(updates))


def unknown_slot_updates(slots: DataFrame, updates: DataFrame) -> DataFrame:
    """Distinct updates whose ``slot_id`` names no slot (the quarantine)."""
    return dedupe_updates(updates.join(slots.select("slot_id"), "slot_id", "left_anti"))


def reservation_status_history(changes: DataFrame) -> DataFrame:
    """Validity intervals of each booking's status and size (slowly changing history).

    Each change's successor is found after range-partitioning the log on
    (booking, changed_at, change_id), so even a booking with a large share of
    all changes is spread over many tasks; repeated deliveries sort next to
    their original and are dropped there (see :mod:`seatsense.operators.sequences`).
    """
    d = next_in_group(changes, "reservation_id", ["changed_at", "change_id"], "changed_at", "valid_to",
                      drop_repeats_of="change_id")
    return (d.where(~is_delete(F.col("op")))
            .select("change_id", "reservation_id", "status", "party_size",
                    F.col("changed_at").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current")))


def late_change_report(changes: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per day of change: changes, late arrivals and the largest delay in seconds."""
    d = dedupe_changes(changes)
    delay = whole_seconds_between(F.col("changed_at"), F.col("ingested_at"))
    return (d.groupBy(F.to_date("changed_at").alias("change_date"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if(delay > late_after_seconds).alias("late"),
                 F.max(delay).cast("bigint").alias("max_delay_seconds"))
            .orderBy("change_date"))


def booking_change_counts_by_op(changes: DataFrame) -> DataFrame:
    """Per month of change and operation: changes and distinct bookings touched."""
    d = dedupe_changes(changes)
    return (d.groupBy(month_label(F.col("changed_at")).alias("month"), "op")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("reservation_id").alias("bookings"))
            .orderBy("month", "op"))
