"""Booking reports: visitors per month, party sizes, outcome mix, lead times, top users.

A booking is successful when its status, upper-cased but not trimmed, is
``SUCCESS``. Every delivered row counts unless a job says it deduplicates:
the figures describe the export as delivered.

Shares of a total are computed against a one-row aggregate joined back to
the grouped rows. The grouped rows are materialized first (they are small),
so the table is scanned once and no window collects rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatsense.functions.calendar import month_label
from seatsense.functions.labels import label_key, status_is
from seatsense.functions.rounding import exact_ratio_rounded, percent_of
from seatsense.session import materialize

SUCCESS = "SUCCESS"
# The account that all walk-in and phone bookings share; it is no single guest.
WALK_IN_USER = 1


def is_successful(status: Column, fold_case: bool = True) -> Column:
    """True for a successful booking status."""
    return status_is(status, SUCCESS, fold_case)


def filter_successful_bookings(reservations: DataFrame, fold_case: bool = True) -> DataFrame:
    """Successful bookings only, all columns unchanged; repeated rows stay repeated."""
    return reservations.where(is_successful(F.col("status"), fold_case))


def dedupe_bookings(reservations: DataFrame) -> DataFrame:
    """One row per ``reservation_id``; copies of a booking are identical, so any copy serves.

    An aggregation on the id with map-side combining: copies that share
    a partition are dropped before the shuffle.
    """
    return reservations.dropDuplicates(["reservation_id"])


def attach_total(grouped: DataFrame, count_col: str, total_name: str = "_total") -> DataFrame:
    """Add the sum of ``count_col`` over all rows of an aggregated frame as a column.

    The aggregated rows are materialized first, so the input behind them is
    scanned once; the one-row total is then broadcast to them.
    """
    grouped = materialize(grouped)
    total = grouped.agg(F.sum(count_col).alias(total_name))
    return grouped.crossJoin(F.broadcast(total))


def monthly_visitors(reservations: DataFrame) -> DataFrame:
    """Visitors (sum of party sizes) per month of successful bookings, NULL month first."""
    ok = filter_successful_bookings(reservations)
    return (ok.groupBy(month_label(F.col("reservation_date")).alias("month"))
            .agg(F.coalesce(F.sum(F.col("party_size").cast("long")), F.lit(0)).cast("bigint")
                 .alias("total_visitors"))
            .orderBy(F.col("month").asc_nulls_first()))


def party_size_counts(successful: DataFrame) -> DataFrame:
    """Successful bookings per party size; NULL size is its own group."""
    return successful.groupBy("party_size").agg(F.count(F.lit(1)).alias("count"))


def party_size_distribution(reservations: DataFrame) -> DataFrame:
    """Count and share of successful bookings per party size, most frequent first.

    A NULL size is shown as 0 but stays its own row; equal counts put the
    smaller size first and a NULL group after a real 0.
    """
    counts = party_size_counts(filter_successful_bookings(reservations))
    return finish_party_sizes(counts)


def finish_party_sizes(counts: DataFrame) -> DataFrame:
    """Shares and order of ``(party_size, count)`` rows."""
    with_total = attach_total(counts, "count")
    return (with_total
            .orderBy(F.col("count").desc(), F.coalesce(F.col("party_size"), F.lit(0)).asc(),
                     F.col("party_size").isNull().asc())
            .select(F.coalesce(F.col("party_size"), F.lit(0)).cast("int").alias("party_size"),
                    F.col("count").cast("bigint").alias("count"),
                    percent_of(F.col("count"), F.col("_total")).alias("ratio")))


def top_party_size_of(counts: DataFrame) -> DataFrame:
    """The first row of the party-size order as a zero- or one-row frame (a min aggregate, no sort)."""
    best = counts.agg(F.min(F.struct(
        (-F.col("count")).alias("neg_count"),
        F.coalesce(F.col("party_size"), F.lit(0)).alias("size"),
        F.col("party_size").isNull().alias("was_null"))).alias("best"))
    return (best.where(F.col("best").isNotNull())
            .select(F.col("best.size").cast("int").alias("party_size"),
                    (-F.col("best.neg_count")).cast("bigint").alias("count")))


def top_party_size(reservations: DataFrame) -> DataFrame:
    """The most frequent party size of successful bookings (no row if there is none)."""
    return top_party_size_of(party_size_counts(filter_successful_bookings(reservations)))


def avg_party_size_of(successful: DataFrame) -> DataFrame:
    """Exact mean party size, rounded half away from zero; 0.0 when no size is known."""
    agg = successful.agg(F.sum(F.col("party_size").cast("long")).alias("s"),
                         F.count("party_size").alias("n"))
    return agg.select(F.coalesce(exact_ratio_rounded(F.col("s"), F.col("n")), F.lit(0.0))
                      .alias("avg_party_size"))


def avg_party_size(reservations: DataFrame) -> DataFrame:
    """Mean party size of successful bookings, exactly one row."""
    return avg_party_size_of(filter_successful_bookings(reservations))


def monthly_party_size_matrix(reservations: DataFrame) -> DataFrame:
    """Successful bookings and visitors per (month, party size)."""
    ok = filter_successful_bookings(reservations)
    return (ok.groupBy(month_label(F.col("reservation_date")).alias("month"), "party_size")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.coalesce(F.sum(F.col("party_size").cast("long")), F.lit(0)).alias("visitors"))
            .orderBy(F.col("month").asc_nulls_first(), F.col("party_size").asc_nulls_first()))


def status_share_by_month(reservations: DataFrame) -> DataFrame:
    """Mix of booking outcomes per month; statuses compared case-insensitively, untrimmed."""
    grouped = (reservations
               .groupBy(month_label(F.col("reservation_date")).alias("month"),
                        label_key(F.col("status")).alias("_key"))
               .agg(F.min("status").alias("status"), F.count(F.lit(1)).alias("bookings")))
    # The window runs over aggregated rows: a handful of statuses per month.
    month_total = F.sum("bookings").over(Window.partitionBy("month"))
    return (grouped.withColumn("_total", month_total)
            .select("month", "status", "bookings",
                    percent_of(F.col("bookings"), F.col("_total")).alias("ratio"))
            .orderBy(F.col("month").asc_nulls_first(), F.col("status").asc_nulls_first()))


def cumulative_visitors(reservations: DataFrame) -> DataFrame:
    """Running visitor total by month and change against the previous month present."""
    months = monthly_visitors(reservations).where(F.col("month").isNotNull())
    # One row per calendar month, so the ordered window is bounded by the date span.
    w = Window.orderBy("month")
    return months.select(
        "month", "total_visitors",
        F.sum("total_visitors").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("bigint")
        .alias("cumulative"),
        (F.col("total_visitors") - F.lag("total_visitors").over(w)).cast("bigint").alias("change"),
    ).orderBy("month")


def booking_lead_time_distribution(reservations: DataFrame) -> DataFrame:
    """Bookings per whole-day lead time (visit date minus booking date)."""
    lead = F.datediff(F.col("reservation_date"), F.to_date(F.col("created_at")))
    ok = F.when(is_successful(F.col("status")), F.lit(1)).otherwise(F.lit(0))
    return (reservations.groupBy(lead.cast("int").alias("lead_days"))
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum(ok).cast("bigint").alias("successful"))
            .orderBy(F.col("lead_days").asc_nulls_first()))


def top_users_by_visits(reservations: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the most visitors from successful bookings.

    The per-user aggregation combines map-side, so the shared walk-in account
    (a tenth of all bookings) is reduced in every task before the shuffle.
    """
    ok = filter_successful_bookings(reservations).where(F.col("user_id").isNotNull())
    per_user = ok.groupBy("user_id").agg(
        F.coalesce(F.sum(F.col("party_size").cast("long")), F.lit(0)).alias("visitors"),
        F.count(F.lit(1)).alias("bookings"))
    top = per_user.orderBy(F.col("visitors").desc(), F.col("bookings").desc(),
                           F.col("user_id").asc()).limit(n)
    # The ranking window sees only the ``n`` rows the limit keeps.
    w = Window.orderBy(F.col("visitors").desc(), F.col("bookings").desc(), F.col("user_id").asc())
    return (top.select(F.row_number().over(w).cast("int").alias("rank"), "user_id",
                       F.col("visitors").cast("bigint").alias("visitors"),
                       F.col("bookings").cast("bigint").alias("bookings"))
            .orderBy("rank"))


def category_share(df: DataFrame, column: str) -> DataFrame:
    """Share of rows per raw label of ``column``, labels compared case-insensitively.

    Rows group on the upper-cased label (untrimmed, NULL its own group); the
    label shown is the group's smallest raw spelling.
    """
    grouped = (df.groupBy(label_key(F.col(column)).alias("_key"))
               .agg(F.min(column).alias("label"), F.count(F.lit(1)).alias("count")))
    return (attach_total(grouped, "count")
            .select("label", F.col("count").cast("bigint").alias("count"),
                    percent_of(F.col("count"), F.col("_total")).alias("ratio"))
            .orderBy(F.col("label").asc_nulls_first()))
