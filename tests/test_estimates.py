"""Estimates stay within their promised error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seatsense.operators import estimates
from seatsense.operators.bookings import filter_successful_bookings
from seatsense.operators.demand import slot_measure_columns
from seatsense.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_bookers_within_five_percent(spark, folder):
    res = read_table(spark, folder, "reservations")
    est = {r["month"]: r["bookers"] for r in estimates.approx_distinct_bookers_by_month(res).collect()}
    ok = filter_successful_bookings(res).where("user_id IS NOT NULL")
    exact = {r["month"]: r["n"] for r in ok.groupBy(F.date_format("reservation_date", "yyyy-MM").alias("month"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[m] - exact[m]) / exact[m] for m in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_users_by_venue_within_five_percent(spark, folder):
    res = read_table(spark, folder, "reservations")
    slots = read_table(spark, folder, "reservation_slots")
    est = {r["venue_id"]: r["users"] for r in estimates.approx_distinct_users_by_venue(res, slots).collect()}
    joined = res.where("user_id IS NOT NULL").join(slots.select("slot_id", "venue_id"), "slot_id")
    exact = {r["venue_id"]: r["n"] for r in joined.groupBy("venue_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[v] - exact[v]) <= 0.05 * exact[v] for v in exact)


def _rank_ok(values, v, q, tol=0.01):
    n = len(values)
    lo = sum(x < v for x in values)
    hi = sum(x <= v for x in values)
    target = q * n
    return lo - tol * n <= target <= hi + tol * n


def test_party_size_quantile_ranks(spark, folder):
    res = read_table(spark, folder, "reservations")
    got = estimates.approx_party_size_quantiles(res).collect()
    ok = filter_successful_bookings(res).where("party_size IS NOT NULL")
    sizes = {}
    for r in ok.select(F.date_format("reservation_date", "yyyy-MM").alias("m"), "party_size").collect():
        sizes.setdefault(r["m"], []).append(r["party_size"])
    assert {r["month"] for r in got} == set(sizes)
    for r in got:
        assert _rank_ok(sizes[r["month"]], r["p50"], 0.5)
        assert _rank_ok(sizes[r["month"]], r["p90"], 0.9)


def test_sellout_minutes_quantile_ranks(spark, folder):
    slots = read_table(spark, folder, "reservation_slots")
    got = estimates.approx_sellout_minutes_quantiles(slots).collect()
    m = slot_measure_columns(slots).where("sold_out = 1 AND sellout_minutes IS NOT NULL")
    mins = {}
    for r in m.select("reservation_time", "sellout_minutes").collect():
        mins.setdefault(r["reservation_time"], []).append(r["sellout_minutes"])
    for r in got:
        vals = mins[r["reservation_time"]]
        assert r["sold_out_slots"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p90"], 0.9)


def test_frequent_age_labels_bounds(spark, folder):
    users = read_table(spark, folder, "users").repartition(7)
    got = {r["age_group"]: r["users"] for r in estimates.approx_frequent_age_labels(users).collect()}
    n = users.count()
    exact = {r["age_group"]: r["count"] for r in users.groupBy("age_group").count().collect()
             if r["age_group"] is not None}
    for label, c in exact.items():
        if c >= 0.01 * n:
            assert label in got
        if c < 0.009 * n:
            assert label not in got
    for label, est in got.items():
        assert exact[label] - 0.001 * n <= est <= exact[label]


def test_frequent_labels_with_few_counters(spark):
    # Made-up labels: more distinct labels than counters forces the summary to discard and under-count.
    rows = [(f"label{i % 50}",) for i in range(5000)] + [("big",)] * 3000
    df = spark.createDataFrame(rows, "age_group string").repartition(4)
    got = {r["age_group"]: r["users"] for r in
           estimates.approx_frequent_age_labels(df, share=0.05, counters=20).collect()}
    assert "big" in got and 3000 - 8000 / 21 <= got["big"] <= 3000


def test_sample_is_repeatable(spark, folder):
    slots = read_table(spark, folder, "reservation_slots")
    a = estimates.sampled_time_slot_preference(slots, 0.2, seed=7).collect()
    b = estimates.sampled_time_slot_preference(slots, 0.2, seed=7).collect()
    assert a == b and len(a) > 0


def test_partition_summary_ships_without_the_package(scratch):
    import subprocess
    import sys

    from pyspark import cloudpickle
    path = os.path.join(scratch, "summary.pkl")
    with open(path, "wb") as f:
        f.write(cloudpickle.dumps(estimates.misra_gries_summarizer(10)))
    # Load and run it where this package cannot be imported, as a fresh executor would.
    code = ("import pickle, sys, pandas as pd; sys.modules.pop('seatsense', None); "
            "f = pickle.load(open(sys.argv[1], 'rb')); "
            "out = next(f(iter([pd.DataFrame({'v': ['a', 'a', None, 'b']})]))); "
            "print(sorted(map(tuple, out.fillna('-').values.tolist())))")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    result = subprocess.run([sys.executable, "-c", code, path], cwd=scratch, env=env,
                            capture_output=True, text=True, timeout=120)
    assert result.returncode == 0, result.stderr
    assert "('a', 2, False)" in result.stdout and "('-', 4, True)" in result.stdout
