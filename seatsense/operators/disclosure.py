"""Visitor statistics that can leave the house: no figure rests on only a few guests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsense.functions.calendar import month_label
from seatsense.functions.labels import normalize_age_label, normalize_gender_label
from seatsense.operators.bookings import WALK_IN_USER, dedupe_bookings, filter_successful_bookings
from seatsense.session import materialize

GROUP = ["venue_id", "month", "age_label", "gender_label"]


def _summed(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ("guests", "bookings", "visitors")])


def publishable_visitor_statistics(reservations: DataFrame, slots: DataFrame, users: DataFrame, least_guests: int = 5) -> DataFrame:
    """Guests, bookings and visitors by venue, month, age and gender, for groups of at least ``least_guests`` guests.

    The bookings of smaller groups are put together without their gender, what is then still too small also without
    its age, and the rest is left out. Each booking counts in one row at most. Bookings of the shared walk-in account,
    and those without a guest or a known slot, are left out.

    A guest has one age and gender, so after one row is made per guest, venue and month, all further figures are plain sums.
    """
    named = dedupe_bookings(filter_successful_bookings(reservations).where(F.col("user_id") != WALK_IN_USER))
    per_guest = (named.join(slots.select("slot_id", "venue_id"), "slot_id")
                 .groupBy("user_id", "venue_id", month_label(F.col("reservation_date")).alias("month"))
                 .agg(F.lit(1).cast("long").alias("guests"), F.count(F.lit(1)).alias("bookings"),
                      F.coalesce(F.sum(F.col("party_size").cast("long")), F.lit(0)).alias("visitors")))
    per_spelling = _summed(per_guest.join(users.select("user_id", "age_group", "gender"), "user_id", "left"),
                           "venue_id", "month", "age_group", "gender")
    groups = materialize(_summed(per_spelling, "venue_id", "month", normalize_age_label(F.col("age_group")).alias("age_label"),
                                 normalize_gender_label(F.col("gender")).alias("gender_label")))

    enough = F.col("guests") >= least_guests
    published = [groups.where(enough)]
    for label in ("gender_label", "age_label"):
        groups = _summed(groups.where(~enough).withColumn(label, F.lit(None).cast("string")), *GROUP)
        published.append(groups.where(enough))
    return reduce(DataFrame.unionByName, published)
