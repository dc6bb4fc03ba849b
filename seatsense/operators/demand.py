"""Slot demand: per-slot measures and the demand reports grouped by any key.

Every demand report has the same three measures per group of slots:

* ``avg_occupancy`` - mean of the per-slot occupancy ``100 * (max - remaining)
  / max`` over slots with positive capacity (0.0 if there are none);
* ``sold_out_rate`` - share of the group's slots whose status is SOLD_OUT;
* ``speed_score``   - mean sell-out speed over all of the group's slots;

and a ``preference_score`` weighting them 0.5 / 0.3 / 0.2 on a 0-10 scale.

The group step is additive: each group carries a slot count, an occupancy sum
and count, a sold-out count and a speed sum. Partial aggregation therefore runs
map-side (a venue holding most slots is reduced before the shuffle), and any
coarser grouping is a re-aggregation of finer partial rows (see
:func:`rollup_demand`), which is how the full report reads the slot table once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatsense.functions.calendar import (hour_label, weekday_index, weekday_label_of_index,
                                          whole_minutes_between)
from seatsense.functions.labels import status_is
from seatsense.functions.rounding import (exact_ratio_rounded, percent_of, round_binary,
                                          round_decimal_mean)
from seatsense.session import materialize

SOLD_OUT = "SOLD_OUT"
# A slot that sells out within this many minutes of opening scores 100 speed; slower ones less.
SELLOUT_HORIZON_MINUTES = 540
# Weights of occupancy, sold-out rate and speed in the preference score, and its divisor.
SCORE_WEIGHTS = (0.5, 0.3, 0.2)
SCORE_DIVISOR = 10.0

MEASURE_COLUMNS = ["slots", "occ_sum", "occ_n", "sold_out_n", "speed_units"]


def occupancy_exact(max_capacity: Column, taken_seats: Column) -> Column:
    """Occupancy ``100 * taken / max`` as a decimal with 12 places; NULL unless capacity is positive.

    ``taken_seats`` may be a sum over slots of the same capacity: the sum of
    their occupancies is then one exact division per capacity.
    """
    num = taken_seats.cast("decimal(20,0)") * F.lit(100)
    return F.when(max_capacity > 0, num / max_capacity.cast("decimal(11,0)"))


def sold_out_flag(status: Column, fold_case: bool = True) -> Column:
    """1 when the status is SOLD_OUT (upper-cased, not trimmed), else 0; capacities are ignored."""
    return F.when(status_is(status, SOLD_OUT, fold_case), F.lit(1)).otherwise(F.lit(0))


def slot_measure_columns(slots: DataFrame, fold_case: bool = True) -> DataFrame:
    """Add the per-slot inputs of the demand measures to a slot frame.

    Adds ``taken`` (seats taken, NULL unless capacity is positive),
    ``sold_out``, ``sellout_minutes`` and ``speed_units`` =
    ``max(0, 540 - minutes)`` for sold-out slots with both timestamps, else 0;
    speed is ``100 * speed_units / 540``. All are 64-bit integers, so the
    per-row work stays in fast integer arithmetic.
    """
    minutes = whole_minutes_between(F.col("created_at"), F.col("updated_at"))
    sold = sold_out_flag(F.col("status"), fold_case)
    units = F.when((sold == 1) & minutes.isNotNull(),
                   F.greatest(F.lit(0), F.lit(SELLOUT_HORIZON_MINUTES) - minutes)).otherwise(F.lit(0))
    taken = F.when(F.col("max_capacity") > 0,
                   F.col("max_capacity").cast("long") - F.col("remaining_capacity").cast("long"))
    return slots.withColumns({"taken": taken, "sold_out": sold, "sellout_minutes": minutes,
                              "speed_units": units.cast("long")})


def slot_metrics(slots: DataFrame, fold_case: bool = True) -> DataFrame:
    """One row per slot: occupancy, sold-out flag, minutes to sell out and sell-out speed.

    Occupancy is not clamped (it may be negative or above 100) and speed has no
    upper cap; a slot that reports selling out before it opened scores above 100.
    """
    m = slot_measure_columns(slots, fold_case)
    minutes = F.col("sellout_minutes")
    speed = F.when((F.col("sold_out") == 1) & minutes.isNotNull(),
                   F.greatest(F.lit(0.0),
                              F.lit(100.0) * (F.lit(1.0) - minutes / F.lit(float(SELLOUT_HORIZON_MINUTES)))))
    return m.select(
        "slot_id",
        (F.col("taken").cast("double") * F.lit(100.0) / F.col("max_capacity")).alias("occupancy"),
        F.col("sold_out").cast("int").alias("sold_out"),
        minutes.cast("bigint").alias("sellout_minutes"),
        F.coalesce(speed, F.lit(0.0)).alias("speed"),
    )


def demand_partials(slots: DataFrame, keys: list[str], fold_case: bool = True,
                    extra_sums: dict[str, Column] | None = None) -> DataFrame:
    """Additive demand measures per group of ``keys``.

    The slots are first summed per (keys, capacity) with integer sums -
    partial aggregation runs map-side, so a venue holding most slots is
    reduced before the shuffle. The mean of per-slot occupancies then needs
    one exact decimal division per (keys, capacity) row instead of one per
    slot: slots of equal capacity add their taken seats. ``extra_sums`` are
    further per-slot sums carried along (name to column).
    """
    extra = extra_sums or {}
    m = slot_measure_columns(slots, fold_case)
    by_capacity = m.groupBy(*keys, "max_capacity").agg(
        F.count(F.lit(1)).alias("slots"), F.sum("taken").alias("taken"),
        F.count("taken").alias("occ_n"), F.sum("sold_out").cast("long").alias("sold_out_n"),
        F.sum("speed_units").alias("speed_units"),
        *[F.sum(c).alias(name) for name, c in extra.items()])
    return by_capacity.groupBy(*keys).agg(
        F.sum("slots").alias("slots"),
        F.sum(occupancy_exact(F.col("max_capacity"), F.col("taken"))).alias("occ_sum"),
        F.sum("occ_n").alias("occ_n"), F.sum("sold_out_n").alias("sold_out_n"),
        F.sum("speed_units").alias("speed_units"),
        *[F.sum(name).alias(name) for name in extra])


def _measure_aggs() -> list[Column]:
    return [F.sum("slots").alias("slots"), F.sum("occ_sum").alias("occ_sum"),
            F.sum("occ_n").alias("occ_n"), F.sum("sold_out_n").alias("sold_out_n"),
            F.sum("speed_units").alias("speed_units")]


def rollup_demand(partials: DataFrame, keys: list[str | Column]) -> DataFrame:
    """Re-aggregate additive partial rows to coarser ``keys``."""
    return partials.groupBy(*keys).agg(*_measure_aggs())


def _floor0(c: Column) -> Column:
    return F.greatest(F.lit(0.0), c)


def preference_score(occupancy: Column, sold_out_rate: Column, speed: Column) -> Column:
    """Weighted 0-10 score of three rounded measures, each floored at 0.

    Computed in doubles left to right, then rounded to one place by the
    double's exact binary value.
    """
    w_occ, w_rate, w_speed = SCORE_WEIGHTS
    raw = (_floor0(occupancy) * F.lit(w_occ) + _floor0(sold_out_rate) * F.lit(w_rate)
           + _floor0(speed) * F.lit(w_speed)) / F.lit(SCORE_DIVISOR)
    return round_binary(raw, 1)


def finish_demand(partials: DataFrame, keep: list[str]) -> DataFrame:
    """Turn additive partial rows into the published measures.

    Output: ``keep`` columns, then ``slots``, ``avg_occupancy``,
    ``sold_out_rate``, ``speed_score`` and ``preference_score``.
    """
    avg_occ = F.coalesce(round_decimal_mean(F.col("occ_sum"), F.col("occ_n")), F.lit(0.0))
    rate = percent_of(F.col("sold_out_n"), F.col("slots"))
    speed = F.coalesce(exact_ratio_rounded(F.col("speed_units"),
                                           F.col("slots") * F.lit(SELLOUT_HORIZON_MINUTES), 100),
                       F.lit(0.0))
    out = partials.select(*keep, "slots", avg_occ.alias("avg_occupancy"), rate.alias("sold_out_rate"),
                          speed.alias("speed_score"))
    return out.withColumn("preference_score",
                          preference_score(F.col("avg_occupancy"), F.col("sold_out_rate"),
                                           F.col("speed_score")))


def demand_by(slots: DataFrame, keys: list[str], fold_case: bool = True) -> DataFrame:
    """Demand measures for every group of ``keys`` (columns of ``slots``)."""
    return finish_demand(demand_partials(slots, keys, fold_case), keys)


def time_slot_rows(partials_by_time: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Finish partial rows keyed by ``reservation_time`` into the time-of-day section."""
    return (finish_demand(partials_by_time, [*extra_keys, "reservation_time"])
            .withColumn("hour", hour_label(F.col("reservation_time"))))


def weekday_rows(partials_by_dow: DataFrame, extra_keys: list[str] = ()) -> DataFrame:
    """Finish partial rows keyed by ``dow`` (0 = Monday) into the weekday section."""
    return (finish_demand(partials_by_dow, [*extra_keys, "dow"])
            .withColumn("weekday", weekday_label_of_index(F.col("dow"))))


def time_slot_preference(slots: DataFrame, fold_case: bool = True) -> DataFrame:
    """Demand by slot start time, NULL time first, then ascending.

    18:00:00 and 18:30:00 are separate rows, both labelled '18시'.
    """
    rows = time_slot_rows(demand_partials(slots, ["reservation_time"], fold_case))
    return (rows.orderBy(F.col("reservation_time").asc_nulls_first())
            .select("reservation_time", "hour", "avg_occupancy", "sold_out_rate", "preference_score"))


def weekday_preference(slots: DataFrame, fold_case: bool = True) -> DataFrame:
    """Demand by weekday of the slot date: NULL dates first, then Monday to Sunday."""
    keyed = slots.withColumn("dow", weekday_index(F.col("reservation_date")))
    rows = weekday_rows(demand_partials(keyed, ["dow"], fold_case))
    return (rows.orderBy(F.col("dow").asc_nulls_first())
            .select("weekday", "avg_occupancy", "sold_out_rate", "preference_score"))


def demand_by_weekday_and_time(slots: DataFrame) -> DataFrame:
    """Heat map of demand for every (weekday, slot time) pair present."""
    keyed = slots.withColumn("dow", weekday_index(F.col("reservation_date")))
    rows = finish_demand(demand_partials(keyed, ["dow", "reservation_time"]), ["dow", "reservation_time"])
    return (rows.orderBy(F.col("dow").asc_nulls_first(), F.col("reservation_time").asc_nulls_first())
            .select(weekday_label_of_index(F.col("dow")).alias("weekday"), "reservation_time",
                    "avg_occupancy", "sold_out_rate", "preference_score"))


def demand_by_venue(slots: DataFrame) -> DataFrame:
    """Slot count and demand measures per venue."""
    return (demand_by(slots, ["venue_id"]).orderBy("venue_id")
            .select("venue_id", "slots", "avg_occupancy", "sold_out_rate", "preference_score"))


def demand_by_date(slots: DataFrame) -> DataFrame:
    """Daily demand trend: slot count and demand measures per slot date, NULL date included."""
    return (demand_by(slots, ["reservation_date"])
            .orderBy(F.col("reservation_date").asc_nulls_first())
            .select("reservation_date", "slots", "avg_occupancy", "sold_out_rate", "preference_score"))


def monthly_demand(slots: DataFrame) -> DataFrame:
    """Per month of slot date: slots, seats offered and taken, and demand measures."""
    keyed = slots.withColumn("month", F.date_format("reservation_date", "yyyy-MM"))
    both = F.col("max_capacity").isNotNull() & F.col("remaining_capacity").isNotNull()
    seats = {"seats_offered": F.col("max_capacity").cast("long"),
             "seats_taken": F.when(both, F.col("max_capacity").cast("long")
                                   - F.col("remaining_capacity").cast("long"))}
    partials = demand_partials(keyed, ["month"], extra_sums=seats)
    done = finish_demand(partials, ["month", "seats_offered", "seats_taken"])
    return (done.orderBy(F.col("month").asc_nulls_first())
            .select("month", "slots", "seats_offered", "seats_taken", "avg_occupancy",
                    "sold_out_rate", "preference_score"))


def venue_monthly_demand(slots: DataFrame) -> DataFrame:
    """Demand trend of every venue: slot count and demand measures per (venue, month of slot date)."""
    keyed = slots.withColumn("month", F.date_format("reservation_date", "yyyy-MM"))
    return (demand_by(keyed, ["venue_id", "month"])
            .orderBy("venue_id", F.col("month").asc_nulls_first())
            .select("venue_id", "month", "slots", "avg_occupancy", "sold_out_rate", "preference_score"))


def _ordered_array(rows: DataFrame, group: str, sort_keys: list[str], fields: list[str]) -> DataFrame:
    """Nest rows into one ordered array per ``group`` value (rows are already aggregated)."""
    packed = F.struct(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(sort_keys)],
                      F.struct(*fields).alias("row"))
    return (rows.groupBy(group)
            .agg(F.sort_array(F.collect_list(packed)).alias("_sorted"))
            .select(group, F.transform("_sorted", lambda x: x["row"]).alias("rows")))


def report_by_venue(slots: DataFrame) -> DataFrame:
    """The time-of-day and weekday sections of the report, per venue.

    The slot table is reduced once to partial rows per (venue, time, weekday),
    materialized in the checkpoint folder; both sections are re-aggregations of
    those rows, so the large table is scanned and shuffled once and the
    per-venue arrays are built from small aggregates.
    """
    keyed = slots.withColumn("dow", weekday_index(F.col("reservation_date")))
    base = materialize(demand_partials(keyed, ["venue_id", "reservation_time", "dow"]))
    times = time_slot_rows(rollup_demand(base, ["venue_id", "reservation_time"]), ["venue_id"])
    days = weekday_rows(rollup_demand(base, ["venue_id", "dow"]), ["venue_id"])
    t = _ordered_array(times, "venue_id", ["reservation_time"],
                       ["hour", "avg_occupancy", "sold_out_rate", "preference_score"]) \
        .withColumnRenamed("rows", "time_slot")
    d = _ordered_array(days, "venue_id", ["dow"],
                       ["weekday", "avg_occupancy", "sold_out_rate", "preference_score"]) \
        .withColumnRenamed("rows", "day_slot")
    return t.join(d, "venue_id").orderBy("venue_id").select("venue_id", "time_slot", "day_slot")


def sellout_minutes_histogram(slots: DataFrame) -> DataFrame:
    """Sold-out slots per hour-wide bucket of minutes to sell out (NULL minutes its own bucket)."""
    m = slot_metrics(slots)
    return (m.where(F.col("sold_out") == 1)
            .groupBy(F.floor(F.col("sellout_minutes") / F.lit(60)).cast("bigint").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("slots"))
            .orderBy(F.col("bucket").asc_nulls_first()))


def sold_out_status_mismatch(slots: DataFrame) -> DataFrame:
    """Slots whose status and seat figures disagree about being sold out."""
    by_status = sold_out_flag(F.col("status")) == 1
    by_seats = F.coalesce((F.col("max_capacity") > 0) & (F.col("remaining_capacity") == 0), F.lit(False))
    return (slots.select("slot_id", by_status.alias("by_status"), by_seats.alias("by_seats"))
            .where(F.col("by_status") != F.col("by_seats")))


def top_sold_out_days(slots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` slot dates with the most sold-out slots, ties to the earlier date.

    Each task keeps its own top ``n`` (a distributed top-k); the ranking
    window then runs over those ``n`` rows only.
    """
    per_day = (slots.where(F.col("reservation_date").isNotNull())
               .groupBy("reservation_date")
               .agg(F.sum(sold_out_flag(F.col("status"))).cast("bigint").alias("sold_out_slots"),
                    F.count(F.lit(1)).alias("slots")))
    order = [F.col("sold_out_slots").desc(), F.col("reservation_date").asc()]
    top = per_day.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", "reservation_date", "sold_out_slots", "slots").orderBy("rank"))
