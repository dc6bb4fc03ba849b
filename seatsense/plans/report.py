"""The full daily report document, built with one read of each table.

Each table is reduced once to a small frame of additive partial measures:

* slots by (slot time, weekday)              -> time-of-day and weekday sections;
* successful bookings by (month, party size) -> monthly visitors, party-size
  distribution, mean party size and the party part of the summary;
* users by (upper-cased age label, upper-cased gender label) -> age and gender
  shares and the rest of the summary.

Every section is a re-aggregation of those partial rows, so sections drawn
from the same table agree with each other and the large tables are shuffled
once each, whatever the number of sections. Sections are nested into ordered
arrays only after aggregation, where they hold a few dozen rows.

All builders take ``by``: extra grouping columns carried by the partial rows.
With ``by=[]`` they build the one report; with ``by=["run_date"]`` they build
one report per date from partial rows tagged with that date (see
:func:`seatsense.plans.snapshots.snapshot_history_backfill`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatsense.functions.calendar import month_label, timestamp_literal, weekday_index
from seatsense.functions.labels import (FEMALE_LABEL, MALE_LABEL, label_key, normalize_age_label,
                                        normalize_gender_label, strip_unicode)
from seatsense.functions.rounding import exact_ratio_rounded, percent_of
from seatsense.operators import customers
from seatsense.operators.bookings import filter_successful_bookings
from seatsense.operators.demand import demand_partials, rollup_demand, time_slot_rows, weekday_rows
from seatsense.session import materialize, materialize_all

GENERATED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss"

SLOT_COLUMNS = ["reservation_date", "reservation_time", "max_capacity", "remaining_capacity",
                "status", "created_at", "updated_at"]
BOOKING_COLUMNS = ["reservation_date", "party_size", "status"]
USER_COLUMNS = ["age_group", "gender"]

SLOT_KEYS = ["reservation_time", "dow"]
BOOKING_KEYS = ["month", "party_size"]
USER_KEYS = ["age_key", "gender_key"]

TIME_ROW = "struct<hour:string,avg_occupancy:double,sold_out_rate:double,preference_score:double>"
DAY_ROW = "struct<weekday:string,avg_occupancy:double,sold_out_rate:double,preference_score:double>"
MONTH_ROW = "struct<month:string,total_visitors:bigint>"
AGE_ROW = "struct<age_group:string,ratio:double>"
GENDER_ROW = "struct<gender:string,ratio:double>"
PARTY_ROW = "struct<party_size:int,count:bigint,ratio:double>"


# Partial aggregates -------------------------------------------------------------------------

def slot_partials(slots: DataFrame, by: list[str] = ()) -> DataFrame:
    """Additive demand measures per (``by``, slot time, weekday)."""
    keyed = slots.withColumn("dow", weekday_index(F.col("reservation_date")))
    return demand_partials(keyed, [*by, *SLOT_KEYS])


def booking_partials(reservations: DataFrame, by: list[str] = ()) -> DataFrame:
    """Successful bookings per (``by``, month, party size): bookings and visitors."""
    ok = filter_successful_bookings(reservations).withColumn("month", month_label(F.col("reservation_date")))
    return (ok.groupBy(*by, *BOOKING_KEYS)
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum(F.col("party_size").cast("long")).alias("visitors")))


def user_partials(users: DataFrame, by: list[str] = ()) -> DataFrame:
    """Users per (``by``, age label key, gender label key), with the smallest raw spellings."""
    keyed = (users.withColumn("age_key", label_key(F.col("age_group")))
             .withColumn("gender_key", label_key(F.col("gender"))))
    return (keyed.groupBy(*by, *USER_KEYS)
            .agg(F.min("age_group").alias("age_spelling"), F.min("gender").alias("gender_spelling"),
                 F.count(F.lit(1)).alias("users")))


# Sections from partials -----------------------------------------------------------------------

def _nested(sort_keys: list[Column], fields: list[Column]) -> Column:
    """Aggregate expression: the group's rows as one array ordered by ``sort_keys``."""
    packed = F.struct(*[k.alias(f"_k{i}") for i, k in enumerate(sort_keys)], F.struct(*fields).alias("row"))
    return F.transform(F.sort_array(F.collect_list(packed)), lambda x: x["row"])


def _nest(rows: DataFrame, by: list[str], sort_keys: list[Column], fields: list[Column], name: str) -> DataFrame:
    """Rows of a small aggregated frame as one ordered array per ``by`` group."""
    return rows.groupBy(*by).agg(_nested(sort_keys, fields).alias(name))


def _assemble(groups: DataFrame, parts: list[DataFrame], by: list[str]) -> DataFrame:
    """Put per-group frames side by side: one row per group of ``groups``.

    Every part has at most one row per group. With no grouping columns each
    part is a one-row global aggregate, attached by a broadcast of that one
    row; otherwise parts are left-joined on the group columns, so a group
    without rows in a part gets NULL there.
    """
    out = groups
    for part in parts:
        out = out.crossJoin(F.broadcast(part)) if not by else out.join(part, list(by), "left")
    return out


def _total_per_group(rows: DataFrame, by: list[str], col: str, name: str) -> DataFrame:
    total = rows.groupBy(*by).agg(F.sum(col).alias(name))
    return rows.crossJoin(F.broadcast(total)) if not by else rows.join(total, list(by))


def demand_sections(sp: DataFrame, by: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """``time_slot`` and ``day_slot`` arrays per group, from slot partials."""
    times = time_slot_rows(rollup_demand(sp, [*by, "reservation_time"]), list(by))
    days = weekday_rows(rollup_demand(sp, [*by, "dow"]), list(by))
    measures = [F.col("avg_occupancy"), F.col("sold_out_rate"), F.col("preference_score")]
    t = _nest(times, by, [F.col("reservation_time")], [F.col("hour"), *measures], "time_slot")
    d = _nest(days, by, [F.col("dow")], [F.col("weekday"), *measures], "day_slot")
    return t, d


def monthly_section(bp: DataFrame, by: list[str] = ()) -> DataFrame:
    """``monthly`` array of (month, total_visitors) per group, NULL month first."""
    months = bp.groupBy(*by, "month").agg(
        F.coalesce(F.sum("visitors"), F.lit(0)).cast("bigint").alias("total_visitors"))
    return _nest(months, by, [F.col("month")], [F.col("month"), F.col("total_visitors")], "monthly")


def _merged_shares(up: DataFrame, by: list[str], key: str, spelling: str, standardise, name: str) -> DataFrame:
    raw = up.groupBy(*by, key).agg(F.min(spelling).alias("spelling"), F.sum("users").alias("users"))
    with_total = _total_per_group(raw, by, "users", "_total")
    n = F.col("users").cast("decimal(38,0)")
    d = F.col("_total").cast("decimal(38,0)")
    tenths = F.when(F.col("_total") > 0, F.call_function("div", n * 2000 + d, d * 2).cast("long"))
    return (with_total.groupBy(*by, standardise(F.col("spelling")).alias(name))
            .agg((F.sum(tenths) / F.lit(10.0)).alias("ratio")))


def customer_parts(up: DataFrame, bp: DataFrame, by: list[str] = ()) -> list[DataFrame]:
    """Per-group frames of the customer report: each section's array and its summary inputs.

    Each section is one aggregation that yields both its ordered array and
    what the summary sentence needs from it (leading age label, female and
    male shares, most common party size).
    """
    age_rows = _merged_shares(up, by, "age_key", "age_spelling", normalize_age_label, "age_group")
    gender_rows = _merged_shares(up, by, "gender_key", "gender_spelling", normalize_gender_label, "gender")
    counts = bp.groupBy(*by, "party_size").agg(F.sum("bookings").alias("count"))
    party_keyed = _total_per_group(counts, by, "count", "_total").select(
        *by, (-F.col("count")).alias("_neg"),
        F.coalesce(F.col("party_size"), F.lit(0)).cast("int").alias("party_size"),
        F.col("party_size").isNull().alias("_null"),
        F.col("count").cast("bigint").alias("count"),
        percent_of(F.col("count"), F.col("_total")).alias("ratio"))

    def share(label: str) -> Column:
        return F.max(F.when(F.col("gender") == label, F.col("ratio")))
    age = age_rows.groupBy(*by).agg(
        _nested([F.col("age_group")], [F.col("age_group"), F.col("ratio")]).alias("age_group"),
        F.min(F.struct((-F.col("ratio")).alias("neg"), F.col("age_group").alias("label"))).alias("_top"))
    gender = gender_rows.groupBy(*by).agg(
        _nested([F.col("gender")], [F.col("gender"), F.col("ratio")]).alias("gender"),
        share(FEMALE_LABEL).alias("_female"), share(MALE_LABEL).alias("_male"))
    party = party_keyed.groupBy(*by).agg(
        _nested([F.col("_neg"), F.col("party_size"), F.col("_null")],
                [F.col("party_size"), F.col("count"), F.col("ratio")]).alias("party_size_distribution"),
        F.min(F.struct(F.col("_neg").alias("neg_count"), F.col("party_size").alias("size"),
                       F.col("_null").alias("was_null"))).alias("_best"))
    avg = bp.groupBy(*by).agg(
        exact_ratio_rounded(F.sum("visitors"),
                            F.sum(F.when(F.col("party_size").isNotNull(), F.col("bookings")))).alias("_avg"))
    return [age, gender, party, avg]


def _empty(type_ddl: str) -> Column:
    return F.array().cast(f"array<{type_ddl}>")


def _customer_fields() -> list[Column]:
    """The customer report's fields, from the per-group pieces attached by :func:`customer_parts`."""
    female = F.coalesce(F.col("_female"), F.lit(0.0))
    male = F.coalesce(F.col("_male"), F.lit(0.0))
    top_age = F.coalesce(strip_unicode(F.col("_top.label")), F.lit(customers.NO_AGE_LABEL))
    party_text = F.when(F.col("_best").isNull(), F.lit(customers.NO_PARTY_TEXT)).otherwise(
        F.format_string(customers.PARTY_TEXT, F.col("_best.size")))
    insight = F.concat(top_age, F.lit(customers.INSIGHT_LEAD), customers.gender_balance(female, male),
                       F.lit(" "), party_text)
    return [F.coalesce(F.col("age_group"), _empty(AGE_ROW)).alias("age_group"),
            F.coalesce(F.col("gender"), _empty(GENDER_ROW)).alias("gender"),
            F.coalesce(F.col("party_size_distribution"), _empty(PARTY_ROW)).alias("party_size_distribution"),
            F.coalesce(F.col("_avg"), F.lit(0.0)).alias("avg_party_size"),
            insight.alias("insight")]


def report_from_partials(groups: DataFrame, sp: DataFrame, bp: DataFrame, up: DataFrame,
                         generated_at: Column, by: list[str] = ()) -> DataFrame:
    """The report row of every group in ``groups`` (one row per ``by`` value)."""
    t, d = demand_sections(sp, by)
    out = _assemble(groups, [t, d, monthly_section(bp, by), *customer_parts(up, bp, by)], list(by))
    return out.select(*by, generated_at.alias("generated_at"),
                      F.coalesce(F.col("time_slot"), _empty(TIME_ROW)).alias("time_slot"),
                      F.coalesce(F.col("day_slot"), _empty(DAY_ROW)).alias("day_slot"),
                      F.coalesce(F.col("monthly"), _empty(MONTH_ROW)).alias("monthly"),
                      F.struct(*_customer_fields()).alias("report"))


def full_report(slots: DataFrame, reservations: DataFrame, users: DataFrame,
                as_of: dt.datetime) -> DataFrame:
    """The whole report as one row.

    Columns: ``generated_at`` (``as_of`` as ``yyyy-MM-dd HH:mm:ss``),
    ``time_slot``, ``day_slot``, ``monthly`` and ``report`` (a struct of
    ``age_group``, ``gender``, ``party_size_distribution``,
    ``avg_party_size`` and ``insight``). Empty sections are empty arrays.

    Each table is scanned once: its partial aggregate is materialized in the
    shared checkpoint folder and every section is derived from it.
    """
    spark = slots.sparkSession
    one_row = spark.range(1).select()
    stamp = F.date_format(timestamp_literal(as_of), GENERATED_AT_FORMAT)
    # Slot and booking partials are bounded by the calendar (times, weekdays,
    # months, party sizes), so they are kept in one partition; user label
    # pairs are free text and keep the default partitioning.
    sp, bp, up = materialize_all(
        [slot_partials(slots), booking_partials(reservations), user_partials(users)], [1, 1, None])
    return report_from_partials(one_row, sp, bp, up, stamp)


def customer_report(users: DataFrame, reservations: DataFrame) -> DataFrame:
    """The customer section as one row: age and gender shares, party sizes, mean size, summary."""
    one_row = users.sparkSession.range(1).select()
    up, bp = materialize_all([user_partials(users), booking_partials(reservations)], [None, 1])
    return _assemble(one_row, customer_parts(up, bp), []).select(*_customer_fields())


def customer_insight(users: DataFrame, reservations: DataFrame) -> DataFrame:
    """One-sentence summary: leading age label, gender balance and most common party size."""
    return customer_report(users, reservations).select("insight")


def visitor_report_by_venue(reservations: DataFrame, slots: DataFrame, users: DataFrame) -> DataFrame:
    """The customer section for every venue, drawn from its successful bookings instead of all registered users.

    Each booking counts with its guest's standard labels ('None' and 'NONE' if the guest is unknown), so the shares are
    rounded once. Bookings without a known slot are left out. Bookings are counted per slot and guest before
    they meet slots and users, so neither a large venue nor the shared walk-in account is a hot key.
    """
    per_slot = (filter_successful_bookings(reservations).groupBy("slot_id", "user_id", "party_size")
                .agg(F.count(F.lit(1)).alias("bookings")))
    per_guest = (per_slot.join(slots.select("slot_id", "venue_id"), "slot_id")
                 .groupBy("venue_id", "user_id", "party_size").agg(F.sum("bookings").alias("bookings")))
    per_spelling = (per_guest.join(users.select("user_id", "age_group", "gender"), "user_id", "left")
                    .groupBy("venue_id", "age_group", "gender", "party_size").agg(F.sum("bookings").alias("bookings")))
    counted = materialize(per_spelling.select(
        "venue_id", "party_size", "bookings", normalize_age_label(F.col("age_group")).alias("age_key"),
        normalize_gender_label(F.col("gender")).alias("gender_key")))
    by = ["venue_id"]
    guests = counted.select(*by, *USER_KEYS, F.col("age_key").alias("age_spelling"), F.col("gender_key").alias("gender_spelling"),
                            F.col("bookings").alias("users"))
    sizes = counted.select(*by, "party_size", "bookings", (F.col("party_size").cast("long") * F.col("bookings")).alias("visitors"))
    return _assemble(counted.select(*by).distinct(), customer_parts(guests, sizes, by), by).select(*by, *_customer_fields())


def report_document(report: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """``(run_date, document)``: the report row as JSON text with NULL fields kept as null."""
    fields = ["generated_at", "time_slot", "day_slot", "monthly", "report"]
    doc = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    if run_date is not None:
        date_col = F.lit(run_date)
    elif "run_date" in report.columns:
        date_col = F.col("run_date")
    else:
        date_col = F.to_date(F.col("generated_at"))
    return report.select(date_col.cast("date").alias("run_date"), doc.alias("document"))
