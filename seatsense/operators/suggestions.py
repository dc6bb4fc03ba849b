"""Venues that a guest may like: those that guests of their own venues visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsense.functions.rounding import percent_of
from seatsense.operators.bookings import WALK_IN_USER, filter_successful_bookings
from seatsense.session import materialize


def venue_suggestions(reservations: DataFrame, slots: DataFrame, most: int = 5) -> DataFrame:
    """Up to ``most`` venues for every guest that they haven't visited, best first.

    A venue scores the largest share, over the guest's own venues, of guests who visited it too; ``because_venue_id``
    is the own venue that gives this share, the smallest on ties. Repeated visits count once. Bookings of the shared
    walk-in account, and those without a guest or a known slot, are left out.

    Of an own venue's list of shares, a guest who knows ``n`` venues needs only the first ``n + most``: whatever comes
    later is beaten by ``most`` others that are new to them. So guests never meet the whole lists of large venues.
    """
    booked = (filter_successful_bookings(reservations).where(F.col("user_id") != WALK_IN_USER)
              .select("user_id", "slot_id").distinct())
    visits = materialize(booked.join(slots.select("slot_id", "venue_id"), "slot_id").select("user_id", "venue_id").distinct())

    guests = visits.groupBy(F.col("venue_id").alias("of_venue")).agg(F.count(F.lit(1)).alias("guests"))
    also = visits.select("user_id", F.col("venue_id").alias("other_id"))
    both = (visits.join(also, "user_id").where(F.col("venue_id") != F.col("other_id"))
            .groupBy("venue_id", "other_id").agg(F.count(F.lit(1)).alias("both")))
    share = F.col("both") / F.col("guests")
    place = F.row_number().over(Window.partitionBy("because_id").orderBy(F.desc("share"), "other_id"))
    shares = (both.join(guests, F.col("venue_id") == F.col("of_venue"))
              .select(F.col("venue_id").alias("because_id"), "other_id", share.alias("share"), "both", "guests")
              .withColumn("place", place))

    known = visits.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    met = known.join(shares, (F.col("venue_id") == F.col("because_id")) & (F.col("place") <= F.col("n") + most))
    new = met.drop("venue_id").join(also, ["user_id", "other_id"], "left_anti")
    best = new.groupBy("user_id", "other_id").agg(F.max(F.struct("share", (-F.col("because_id")).alias("order"), "both", "guests")).alias("best"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("best.share"), "other_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "user_id", "rank", F.col("other_id").alias("venue_id"), (-F.col("best.order")).alias("because_venue_id"),
        percent_of(F.col("best.both"), F.col("best.guests")).alias("score"))
