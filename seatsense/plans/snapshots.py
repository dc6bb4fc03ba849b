"""Publishing the report: the scheduled dated snapshot, a local file and backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatsense.functions.calendar import timestamp_literal
from seatsense.operators.demand import MEASURE_COLUMNS, report_by_venue
from seatsense.plans.report import (BOOKING_COLUMNS, BOOKING_KEYS, DAY_ROW, GENERATED_AT_FORMAT, SLOT_COLUMNS,
                                    SLOT_KEYS, TIME_ROW, USER_COLUMNS, USER_KEYS, booking_partials, full_report,
                                    report_document, report_from_partials, slot_partials, user_partials)
from seatsense.sources.sinks import JSON_OPTIONS, new_run_path, read_dated_snapshot, write_dated_snapshot, write_json_file
from seatsense.sources.tables import read_table


def read_report_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three report tables with declared types; a missing column fails here, before any write."""
    slots = read_table(spark, source_dir, "reservation_slots", SLOT_COLUMNS)
    bookings = read_table(spark, source_dir, "reservations", BOOKING_COLUMNS)
    users = read_table(spark, source_dir, "users", USER_COLUMNS)
    return slots, bookings, users


def publish_daily_snapshot(slots: DataFrame, reservations: DataFrame, users: DataFrame,
                           as_of: dt.datetime, folder: str) -> DataFrame:
    """Write the report for ``as_of`` as that day's JSON snapshot under ``folder``.

    The snapshot lands in ``folder/run_date=<date>/``; a rerun on the same date
    replaces only that date. The report is a single plan, written by one job:
    if any section fails, nothing is published. Returns ``(run_date, document)``
    read back from the written files.
    """
    run_date = as_of.date()
    doc = report_document(full_report(slots, reservations, users, as_of), run_date)
    write_dated_snapshot(doc, folder)
    spark = slots.sparkSession
    return (read_dated_snapshot(spark, folder)
            .where(F.col("run_date") == F.lit(run_date)))


def daily_analysis_snapshot(spark: SparkSession, source_dir: str, as_of: dt.datetime,
                            folder: str) -> DataFrame:
    """Scheduled entry point: read the three tables, build the report, publish the snapshot."""
    slots, bookings, users = read_report_inputs(spark, source_dir)
    return publish_daily_snapshot(slots, bookings, users, as_of, folder)


def local_report_file(spark: SparkSession, source_dir: str, as_of: dt.datetime, path: str) -> DataFrame:
    """Manual run: write the report as one JSON file at ``path``; return ``(path, insight)``.

    The insight is read back from the written file.
    """
    slots, bookings, users = read_report_inputs(spark, source_dir)
    doc = report_document(full_report(slots, bookings, users, as_of))
    write_json_file(doc, path)
    written = spark.read.text(path).select(
        F.get_json_object(F.col("value"), "$.report.insight").alias("insight"))
    return written.select(F.lit(path).alias("path"), "insight")


def publish_venue_documents(slots: DataFrame, as_of: dt.datetime, folder: str) -> DataFrame:
    """Write every venue's demand sections as a JSON document of its own, beside that day's snapshot; return what is published.

    The documents of a run are ``folder/run_date=<date>/venues/run-<id>/venue_id=<id>/part-*``. The file ``current``
    beside the runs names the one that counts and is replaced last: a failed run publishes nothing, and a rerun
    replaces all venue documents of its date. Returns ``run_date``, ``venue_id`` and the documents' fields.
    """
    spark, run_date = slots.sparkSession, as_of.date()
    place = f"{folder.rstrip('/')}/run_date={run_date}/venues"
    run = new_run_path(place)
    stamp = F.date_format(timestamp_literal(as_of), GENERATED_AT_FORMAT)
    sections = report_by_venue(slots).select("venue_id", stamp.alias("generated_at"), "time_slot", "day_slot")
    (sections.repartition("venue_id").write.mode("errorifexists").options(**JSON_OPTIONS, encoding="UTF-8")
     .partitionBy("venue_id").json(run))
    write_json_file(spark.range(1).select(F.lit(run.rsplit("/", 1)[1]).alias("document")), f"{place}/current")
    return read_venue_documents(spark, run_date, folder)


def read_venue_documents(spark: SparkSession, run_date: dt.date, folder: str) -> DataFrame:
    """The published venue documents of one date."""
    place = f"{folder.rstrip('/')}/run_date={run_date}/venues"
    run = spark.read.text(f"{place}/current").first()["value"]
    fields = f"generated_at string, time_slot array<{TIME_ROW}>, day_slot array<{DAY_ROW}>, venue_id bigint"
    documents = spark.read.schema(fields).json(f"{place}/{run}")
    return documents.select(F.lit(run_date).alias("run_date"), "venue_id", "generated_at", "time_slot", "day_slot")


def inclusion_date(created_at: Column, start: dt.date, end: dt.date, at: dt.time) -> Column:
    """First snapshot date in [start, end] whose as-of moment (date + ``at``) is at or after ``created_at``.

    Rows created before the first snapshot (or with no creation time) belong
    to every snapshot; rows created after the last one to none (NULL).
    """
    offset = at.hour * 3600 + at.minute * 60 + at.second
    shifted = created_at - F.expr(f"INTERVAL {offset} SECONDS")
    d0 = F.to_date(shifted)
    first = F.when(shifted == d0.cast("timestamp_ntz"), d0).otherwise(F.date_add(d0, 1))
    first = F.greatest(F.coalesce(first, F.lit(start)), F.lit(start))
    return F.when(first <= F.lit(end), first)


def cumulative_by_date(partials: DataFrame, keys: list[str], sums: list[str], mins: list[str],
                       end: dt.date) -> DataFrame:
    """Turn partial rows tagged ``first_date`` into running totals per ``run_date``.

    Per key, a window over its (few) first-date rows gives running sums (and
    running minima); each running row then stands for every date up to the
    key's next first-date, so the output has one row per (date, key present by
    then) - the size of the reports themselves, with no pairing of dates and rows.
    """
    w = Window.partitionBy(*keys).orderBy("first_date")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.sum(c).over(running).alias(c) for c in sums] + [F.min(c).over(running).alias(c) for c in mins]
    nxt = F.lead("first_date").over(w)
    upto = F.coalesce(F.date_sub(nxt, 1), F.lit(end))
    return (partials.select(*keys, "first_date", *cols, upto.alias("_upto"))
            .select(*keys, *sums, *mins,
                    F.explode(F.sequence(F.col("first_date"), F.col("_upto"))).alias("run_date")))


def snapshot_history_backfill(spark: SparkSession, source_dir: str, start: dt.date, end: dt.date,
                              folder: str, at: dt.time = dt.time(0, 0)) -> DataFrame:
    """Rebuild the snapshots for each date from ``start`` to ``end``, as of ``at`` on that date.

    A snapshot of date D sees the rows created by D + ``at``. All dates are
    built in one pass: each table is reduced once to partial measures per
    (first date that includes the row, report key), turned into running totals
    per date, and the report is assembled per date from those. Every date
    replaces only its own snapshot. Returns the rebuilt ``(run_date, document)`` rows.
    """
    slots = read_table(spark, source_dir, "reservation_slots", SLOT_COLUMNS)
    books = read_table(spark, source_dir, "reservations", BOOKING_COLUMNS + ["created_at"])
    users = read_table(spark, source_dir, "users", USER_COLUMNS + ["created_at"])

    def tagged(df: DataFrame) -> DataFrame:
        return (df.withColumn("first_date", inclusion_date(F.col("created_at"), start, end, at))
                .where(F.col("first_date").isNotNull()))

    sp = cumulative_by_date(slot_partials(tagged(slots), ["first_date"]), SLOT_KEYS,
                            MEASURE_COLUMNS, [], end)
    bp = cumulative_by_date(booking_partials(tagged(books), ["first_date"]), BOOKING_KEYS,
                            ["bookings", "visitors"], [], end)
    up = cumulative_by_date(user_partials(tagged(users), ["first_date"]), USER_KEYS,
                            ["users"], ["age_spelling", "gender_spelling"], end)
    dates = spark.range((end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("run_date"))
    stamp = F.date_format(F.col("run_date").cast("timestamp_ntz")
                          + F.expr(f"INTERVAL {at.hour * 3600 + at.minute * 60 + at.second} SECONDS"),
                          GENERATED_AT_FORMAT)
    reports = report_from_partials(dates, sp, bp, up, stamp, ["run_date"])
    write_dated_snapshot(report_document(reports), folder)
    return (read_dated_snapshot(spark, folder)
            .where(F.col("run_date").between(F.lit(start), F.lit(end))).orderBy("run_date"))
