"""Incremental monthly visitors equal the batch answer, however the changes are split into runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from seatsense.operators.bookings import monthly_visitors
from seatsense.operators.changes import merge_reservation_changes
from seatsense.plans import incremental
from seatsense.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request, data_root):
    folder = os.path.join(data_root, request.param)
    return read_table(spark, folder, "reservations"), read_table(spark, folder, "reservation_changes")


def _expected(res, changes):
    return [tuple(r) for r in monthly_visitors(merge_reservation_changes(res, changes)).collect()]


def _cutoffs(changes, n):
    qs = changes.approxQuantile("ingested_at_s", [i / n for i in range(1, n)], 0.0)
    return [dt.datetime.fromtimestamp(q, dt.timezone.utc).replace(tzinfo=None) for q in qs]


def test_single_run_equals_batch(spark, tables, scratch):
    res, changes = tables
    got = incremental.run_incremental_monthly(spark, res, changes, os.path.join(scratch, "state"))
    assert [tuple(r) for r in got.collect()] == _expected(res, changes)


def test_many_runs_and_a_lost_run_equal_batch(spark, tables, scratch):
    res, changes = tables
    root = os.path.join(scratch, "state")
    secs = changes.withColumn("ingested_at_s", F.unix_timestamp(F.col("ingested_at").cast("timestamp")))
    cuts = _cutoffs(secs, 4)
    incremental.run_incremental_monthly(spark, res, changes, root, until=cuts[0])
    # A run that writes its state but stops before committing it.
    state = incremental.VersionedState(spark, root)
    prev = state.latest()
    incremental.apply_booking_batch(state, incremental.booking_base(res),
                                    changes.where(F.col("ingested_at") <= F.lit(cuts[1])), prev + 1, prev)
    assert state.latest() == prev
    for cut in cuts[1:]:
        incremental.run_incremental_monthly(spark, res, changes, root, until=cut)
    got = incremental.run_incremental_monthly(spark, res, changes, root)
    assert [tuple(r) for r in got.collect()] == _expected(res, changes)
    again = incremental.run_incremental_monthly(spark, res, changes, root)
    assert [tuple(r) for r in again.collect()] == _expected(res, changes)


def test_current_bookings_equal_batch_merge(spark, tables, scratch):
    res, changes = tables
    root = os.path.join(scratch, "state")
    incremental.run_incremental_monthly(spark, res, changes, root)
    state = incremental.VersionedState(spark, root)
    merged = incremental.current_bookings(state, incremental.booking_base(res))
    expected = merge_reservation_changes(res, changes)
    assert sorted(merged.collect()) == sorted(expected.collect())


def test_growing_export_equals_batch(spark, tables, scratch):
    """Bookings reach the export after their changes, before them, or without any."""
    res, changes = tables
    root = os.path.join(scratch, "state")
    secs = changes.withColumn("ingested_at_s", F.unix_timestamp(F.col("ingested_at").cast("timestamp")))
    for part, cut in zip((5, 3, 1), [*_cutoffs(secs, 3), None]):
        got = incremental.run_incremental_monthly(spark, res.where(F.col("reservation_id") % 7 >= part - 1), changes, root, until=cut)
    assert [tuple(r) for r in got.collect()] == _expected(res, changes)
    # More bookings without new changes are added too.
    more = res.where("reservation_id IS NOT NULL").withColumn("reservation_id", F.col("reservation_id") + 10**9)
    got = incremental.run_incremental_monthly(spark, res.unionByName(more), changes, root)
    assert [tuple(r) for r in got.collect()] == _expected(res.unionByName(more), changes)
