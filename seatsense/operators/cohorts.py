"""How many guests come back after their first visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatsense.functions.calendar import month_label
from seatsense.functions.rounding import percent_of
from seatsense.operators.bookings import WALK_IN_USER, filter_successful_bookings


def guest_retention_cohorts(reservations: DataFrame) -> DataFrame:
    """Guests by the month of their first visit, and how many of them visit in each month since.

    A visit is a successful booking with a guest and a date; the shared walk-in account is no guest.
    Returns ``cohort_month``, ``months_since``, ``guests``, ``cohort_size`` and ``ratio`` in percent.

    Bookings are first reduced to one row per guest and month, so repeated rows change nothing, and
    the first month is found among those few.
    """
    visits = filter_successful_bookings(reservations).where(
        F.col("user_id").isNotNull() & (F.col("user_id") != WALK_IN_USER) & F.col("reservation_date").isNotNull())
    months = visits.select("user_id", F.trunc("reservation_date", "month").alias("month")).distinct()
    first = months.withColumn("first", F.min("month").over(Window.partitionBy("user_id")))
    since = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    counted = first.groupBy("first", since.alias("months_since")).agg(F.count(F.lit(1)).alias("guests"))
    # All guests of a cohort visit in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("guests"))).over(Window.partitionBy("first"))
    return (counted.withColumn("cohort_size", size)
            .select(month_label(F.col("first")).alias("cohort_month"), "months_since", "guests", "cohort_size",
                    percent_of(F.col("guests"), F.col("cohort_size")).alias("ratio")))
