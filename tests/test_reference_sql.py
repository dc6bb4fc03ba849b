"""Every query that has a DuckDB statement gives the same rows in Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from seatsense.operators.reference_sql import reference_queries
from seatsense.plans import jobs

TABLES = ["reservation_slots", "reservations", "users", "reservation_changes", "slot_updates"]
# Statements of queries that run as library jobs; the stream queries need their input fed as files
# and are compared in their own tests.
STATEMENTS = {name: sql for name, sql in reference_queries().items() if hasattr(jobs, f"{name}_job")}

# Queries whose output order is part of their result.
ORDERED = {"time_slot_preference", "weekday_preference", "party_size_distribution", "monthly_visitors",
           "age_distribution", "gender_distribution", "top_users_by_visits", "top_sold_out_days",
           "cumulative_visitors", "demand_by_weekday_and_time", "demand_by_date", "monthly_demand"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, type(x).__name__, x if x is not None else 0) for x in row)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference(spark, tables, name):
    folder, con = tables
    expected = [tuple(_norm(x) for x in r) for r in con.sql(STATEMENTS[name]).fetchall()]
    job = getattr(jobs, f"{name}_job")
    got = [tuple(_norm(x) for x in r) for r in job(spark, folder).collect()]
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=_sort_key) == sorted(expected, key=_sort_key)


def test_dates_are_dates(spark, tables):
    folder, _ = tables
    row = jobs.demand_by_date_job(spark, folder).where("reservation_date IS NOT NULL").first()
    assert isinstance(row["reservation_date"], dt.date)
