"""Declared schemas of the booking tables.

Each table lists the columns the jobs read, with their Spark types. A reader
selects exactly these columns, so wider source tables are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESERVATION_SLOTS = T.StructType([
    T.StructField("slot_id", T.LongType()),
    T.StructField("venue_id", T.LongType()),
    T.StructField("reservation_date", T.DateType()),
    T.StructField("reservation_time", T.StringType()),
    T.StructField("max_capacity", T.IntegerType()),
    T.StructField("remaining_capacity", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("memo", T.StringType()),
])

RESERVATIONS = T.StructType([
    T.StructField("reservation_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("slot_id", T.LongType()),
    T.StructField("reservation_date", T.DateType()),
    T.StructField("reservation_time", T.StringType()),
    T.StructField("party_size", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("request_note", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("age_group", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("signup_channel", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

RESERVATION_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("reservation_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("party_size", T.IntegerType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

SLOT_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("slot_id", T.LongType()),
    T.StructField("remaining_capacity", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

TABLES: dict[str, T.StructType] = {
    "reservation_slots": RESERVATION_SLOTS,
    "reservations": RESERVATIONS,
    "users": USERS,
    "reservation_changes": RESERVATION_CHANGES,
    "slot_updates": SLOT_UPDATES,
}

# Column used to split a parallel database read into id ranges.
ID_COLUMNS: dict[str, str] = {
    "reservation_slots": "slot_id",
    "reservations": "reservation_id",
    "users": "user_id",
    "reservation_changes": "change_id",
    "slot_updates": "update_id",
}


def project(schema: T.StructType, columns: list[str] | None) -> T.StructType:
    """The sub-schema holding ``columns`` in the given order (all when None)."""
    if columns is None:
        return schema
    by_name = {f.name: f for f in schema.fields}
    unknown = [c for c in columns if c not in by_name]
    if unknown:
        raise KeyError(f"columns not in the declared schema: {unknown}")
    return T.StructType([by_name[c] for c in columns])
