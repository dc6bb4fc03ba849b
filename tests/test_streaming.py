"""Streaming jobs over a folder of change files: restart safety, repeated deliveries, late data."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seatsense.operators.bookings import monthly_visitors
from seatsense.operators.changes import merge_reservation_changes
from seatsense.plans import incremental
from seatsense.sources.schemas import RESERVATION_CHANGES, RESERVATIONS
from seatsense.streaming import changes as streams

T0 = dt.datetime(2024, 1, 1, 12, 0)


def _bookings(spark):
    rows = [(i, 10 + i, 100 + i, dt.date(2024, 1 + i % 3, 5), "18:00:00", 2, "SUCCESS", T0, None, None)
            for i in range(1, 7)]
    rows.append(rows[0])  # a repeated delivery of the export
    return spark.createDataFrame(rows, RESERVATIONS)


def _change_files(spark, folder):
    """Three arrival-ordered files of made-up changes, with a copy and a late arrival."""
    h = dt.timedelta(hours=1)
    batches = [
        [(1, 1, "UPDATE", "CANCELLED", 2, T0 + h, T0 + h), (2, 2, "UPDATE", "SUCCESS", 5, T0 + h, T0 + h)],
        [(3, 7, "INSERT", "SUCCESS", 3, T0 + 2 * h, T0 + 2 * h), (2, 2, "UPDATE", "SUCCESS", 5, T0 + h, T0 + h),
         (4, 3, "DELETE", None, None, T0 + 3 * h, T0 + 3 * h)],
        # arrives last but happened first: must not override change 1
        [(5, 1, "UPDATE", "SUCCESS", 9, T0 + 0.5 * h, T0 + 4 * h), (6, 2, "UPDATE", "NO_SHOW", 5, T0 + 5 * h, T0 + 5 * h)],
    ]
    frames = []
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, RESERVATION_CHANGES)
        df.coalesce(1).write.parquet(os.path.join(folder, f"batch{i}"))
        frames.append(df)
    all_rows = frames[0]
    for f in frames[1:]:
        all_rows = all_rows.unionByName(f)
    return [os.path.join(folder, f"batch{i}") for i in range(len(batches))], all_rows


def _arrive(folder, staged, feed):
    os.makedirs(feed, exist_ok=True)
    for path in staged:
        for name in sorted(os.listdir(path)):
            if name.startswith("part-"):
                os.rename(os.path.join(path, name), os.path.join(feed, os.path.basename(path) + name))


def test_booking_stream_restarts_and_equals_batch(spark, scratch):
    res = _bookings(spark)
    staged, all_changes = _change_files(spark, os.path.join(scratch, "staged"))
    feed = os.path.join(scratch, "feed")
    root, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")

    def run():
        stream = streams.read_log_stream(spark, feed, RESERVATION_CHANGES)
        return streams.stream_booking_changes(spark, stream, res, root, ckpt)

    _arrive(scratch, staged[:2], feed)
    run()
    _arrive(scratch, staged[2:], feed)
    state = run()
    run()  # a restart with nothing new changes nothing
    expected = merge_reservation_changes(res, all_changes)
    assert sorted(streams.merged_bookings(state).collect()) == sorted(expected.collect())
    got = [tuple(r) for r in incremental.current_monthly_visitors(state).collect()]
    assert got == [tuple(r) for r in monthly_visitors(expected).collect()]
    merged = {r["reservation_id"]: r for r in streams.merged_bookings(state).collect()}
    assert merged[1]["status"] == "CANCELLED" and 3 not in merged and merged[7]["party_size"] == 3


def test_hourly_counts_drop_changes_older_than_the_limit(spark, scratch):
    # Made-up changes: the third arrives after the first two and is 8 days older than the latest.
    rows = [(1, 1, "UPDATE", "SUCCESS", 2, T0, T0),
            (2, 2, "UPDATE", "SUCCESS", 2, T0 + dt.timedelta(days=10), T0 + dt.timedelta(days=10)),
            (3, 3, "INSERT", "SUCCESS", 2, T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=11)),
            (4, 4, "INSERT", "SUCCESS", 2, T0 + dt.timedelta(days=4), T0 + dt.timedelta(days=12)),
            (4, 4, "INSERT", "SUCCESS", 2, T0 + dt.timedelta(days=4), T0 + dt.timedelta(days=12))]
    folder = os.path.join(scratch, "feed")
    for i, row in enumerate(rows):
        spark.createDataFrame([row], RESERVATION_CHANGES).write.parquet(os.path.join(scratch, f"s{i}"))
        _arrive(scratch, [os.path.join(scratch, f"s{i}")], folder)
    stream = streams.read_log_stream(spark, folder, RESERVATION_CHANGES)
    state = streams.run_hourly_change_counts(stream, os.path.join(scratch, "state"), os.path.join(scratch, "ckpt"))
    got = {(r["window_start"], r["op"]): r["changes"] for r in streams.hourly_counts(state).collect()}
    assert got == {(T0, "UPDATE"): 1, (T0 + dt.timedelta(days=10), "UPDATE"): 1,
                   (T0 + dt.timedelta(days=4), "INSERT"): 1}
    emitted = {r["window_start"] for r in streams.hourly_counts(state, emitted_only=True).collect()}
    assert T0 in emitted and T0 + dt.timedelta(days=10) not in emitted


def test_new_checkpoint_over_kept_state_loses_nothing(spark, scratch):
    """A stream whose batch numbers start again is not taken for the one before."""
    res = _bookings(spark)
    staged, all_changes = _change_files(spark, os.path.join(scratch, "staged"))
    for name, part in (("one", staged[:2]), ("two", staged[2:])):
        feed = os.path.join(scratch, f"feed-{name}")
        _arrive(scratch, part, feed)
        stream = streams.read_log_stream(spark, feed, RESERVATION_CHANGES)
        state = streams.stream_booking_changes(spark, stream, res, os.path.join(scratch, "state"), os.path.join(scratch, f"ckpt-{name}"))
    assert sorted(streams.merged_bookings(state).collect()) == sorted(merge_reservation_changes(res, all_changes).collect())


def test_closed_windows_are_written_once(spark, scratch):
    """Made-up changes, one every third day; each file closes the windows more than a week back."""
    rows = [(i, i, "UPDATE", "SUCCESS", 2, T0 + dt.timedelta(days=3 * i), T0 + dt.timedelta(days=3 * i)) for i in range(8)]
    feed, root = os.path.join(scratch, "feed"), os.path.join(scratch, "state")
    expected = {T0 + dt.timedelta(days=3 * i): 1 for i in range(8)}

    def run(checkpoint):
        stream = streams.read_log_stream(spark, feed, RESERVATION_CHANGES)
        return streams.run_hourly_change_counts(stream, root, os.path.join(scratch, checkpoint))

    for i, row in enumerate(rows):
        spark.createDataFrame([row], RESERVATION_CHANGES).coalesce(1).write.parquet(os.path.join(scratch, f"s{i}"))
        _arrive(scratch, [os.path.join(scratch, f"s{i}")], feed)
        if i in (4, 7):
            state = run("ckpt")
    for state in (state, run("ckpt"), run("another")):
        counts = streams.hourly_counts(state).collect()
        assert len(counts) == len(expected) and {r["window_start"]: r["changes"] for r in counts} == expected
        assert streams.hourly_counts(state, emitted_only=True).count() == 5


def test_changes_join_a_kept_snapshot_without_shuffling_it(spark, scratch):
    """Also in a session whose catalog doesn't know the snapshot yet."""
    state = incremental.VersionedState(spark, os.path.join(scratch, "it's kept"))
    base = state.snapshot_once("base", incremental.booking_base(_bookings(spark)), "reservation_id")
    expected = sorted(base.collect())
    for table in spark.catalog.listTables():
        if table.name.startswith("snapshot_"):
            spark.sql(f"DROP TABLE {table.name}")
    again = state.snapshot_once("base", None)
    assert sorted(again.collect()) == expected and len(expected) == 6
    changed = spark.range(1, 4).withColumnRenamed("id", "reservation_id")
    joined = changed.hint("merge").join(again, "reservation_id", "left")
    assert joined.count() == 3
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
