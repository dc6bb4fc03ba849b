"""Guests who hold two tables at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatsense.operators.alternatives import seconds_of_day
from seatsense.operators.bookings import WALK_IN_USER, filter_successful_bookings


def double_booked_guests(bookings: DataFrame, minutes: int = 120) -> DataFrame:
    """Pairs of successful bookings of one guest that start less than ``minutes`` apart, also across midnight.

    ``bookings`` has one row per booking. Those of the shared walk-in account, and those without a guest, a date or a
    readable time, are left out. Returns ``user_id``, ``first_reservation_id`` (starts earlier, or has the smaller id),
    ``second_reservation_id``, ``seconds_apart`` and ``same_slot`` (both are for the same known slot).

    Time is cut into spans as long as a table is held, so overlapping bookings start in the same span or in
    neighbouring ones. They meet by guest and span: a guest's whole history is never compared with itself.
    """
    held = minutes * 60
    start = F.unix_date("reservation_date").cast("long") * 86400 + seconds_of_day(F.col("reservation_time"))
    timed = (filter_successful_bookings(bookings).where(F.col("user_id") != WALK_IN_USER)
             .select("user_id", F.struct(start.alias("start"), F.col("reservation_id").alias("id")).alias("booking"), "slot_id")
             .where(F.col("booking.start").isNotNull()))
    span = F.floor(F.col("booking.start") / held)
    first = timed.select("user_id", F.explode(F.array(span, span + 1)).alias("span"), F.col("booking").alias("first"),
                         F.col("slot_id").alias("first_slot"))
    second = timed.select("user_id", span.alias("span"), F.col("booking").alias("second"), F.col("slot_id").alias("second_slot"))
    apart = F.col("second.start") - F.col("first.start")
    return (first.join(second, ["user_id", "span"]).where((F.col("first") < F.col("second")) & (apart < held))
            .select("user_id", F.col("first.id").alias("first_reservation_id"), F.col("second.id").alias("second_reservation_id"),
                    apart.cast("int").alias("seconds_apart"),
                    F.coalesce(F.col("first_slot") == F.col("second_slot"), F.lit(False)).alias("same_slot")))
