"""Physical plan checks: pruned scans, no Python in reports, one scan per table, few shuffles."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from seatsense.operators import bookings, changes, customers, demand
from seatsense.plans import jobs
from seatsense.plans.report import BOOKING_COLUMNS, SLOT_COLUMNS, USER_COLUMNS, full_report
from seatsense.sources.tables import read_table

PYTHON_NODES = r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def static_plans(spark):
    """Plans as planned before run time: no adaptive re-planning, no broadcast joins."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", [
    "time_slot_preference", "weekday_preference", "demand_by_venue", "monthly_visitors",
    "party_size_distribution", "age_distribution", "gender_distribution", "customer_report",
    "full_report", "report_by_venue", "visitor_age_distribution", "top_users_by_visits",
    "slot_capacity_reconciliation", "merge_reservation_changes", "reservation_status_history",
])
def test_no_python_evaluation(spark, folder, name):
    assert not re.search(PYTHON_NODES, _plan(getattr(jobs, f"{name}_job")(spark, folder)))


def test_demand_scan_reads_only_needed_columns(spark, folder):
    plan = _plan(jobs.time_slot_preference_job(spark, folder))
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    names = [c.split("#")[0] for c in scanned.split(",")]
    assert names == ["reservation_time", "max_capacity", "remaining_capacity", "status", "created_at",
                     "updated_at"]


def test_demand_aggregates_map_side_with_one_shuffle(spark, folder, static_plans):
    plan = _plan(demand.demand_by_venue(read_table(spark, folder, "reservation_slots")))
    assert "partial_count" in plan and "partial_sum" in plan
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2  # by (venue, capacity), then by venue


def test_full_report_reads_each_table_once(spark, folder):
    slots = read_table(spark, folder, "reservation_slots", SLOT_COLUMNS)
    books = read_table(spark, folder, "reservations", BOOKING_COLUMNS)
    users = read_table(spark, folder, "users", USER_COLUMNS)
    report = full_report(slots, books, users, dt.datetime(2026, 1, 1))
    # The large tables were each scanned once, into materialized partials;
    # the report itself only reads those.
    assert "FileScan parquet" not in _plan(report)
    assert "CartesianProduct" not in _plan(report)


def test_shares_read_their_table_once(spark, folder):
    users = read_table(spark, folder, "users", USER_COLUMNS)
    assert "FileScan parquet" not in _plan(customers.age_distribution(users))
    res = read_table(spark, folder, "reservations", BOOKING_COLUMNS)
    assert "FileScan parquet" not in _plan(bookings.party_size_distribution(res))


def test_status_history_never_groups_a_whole_booking(spark, folder, static_plans):
    plan = _plan(changes.reservation_status_history(read_table(spark, folder, "reservation_changes")))
    # Windows run per (range partition, booking), never per booking alone.
    assert "hashpartitioning(reservation_id" not in plan
    assert "hashpartitioning(_pid" in plan


def test_merge_joins_on_aggregation_partitioning(spark, folder, static_plans):
    res = read_table(spark, folder, "reservations")
    ch = read_table(spark, folder, "reservation_changes")
    plan = _plan(changes.merge_reservation_changes(res, ch))
    assert plan.count("SortMergeJoin") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2  # one per input, none for the join


def test_skewed_user_is_reduced_before_the_join(spark, folder, static_plans):
    plan = _plan(customers.visitor_age_distribution(read_table(spark, folder, "reservations"),
                                                    read_table(spark, folder, "users")))
    assert "FileScan parquet" not in plan  # grouped rows were materialized after the per-user aggregate
