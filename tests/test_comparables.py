"""Similar venues for any threshold, against all pairs compared in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from seatsense.operators.comparables import venue_comparables
from seatsense.operators.demand import demand_by_weekday_and_time
from seatsense.sources.schemas import RESERVATION_SLOTS


@pytest.fixture(scope="module")
def slots(spark):
    """Made-up slots: every venue is open at some times only, venue 12 at none, and venue 11 never has a guest."""
    rnd, rows = random.Random(11), []
    for venue in range(12):
        for time in rnd.sample(["11:00:00", "12:00:00", "18:00:00", "19:00:00", "20:00:00"], rnd.randint(2, 4)):
            for day in rnd.sample(range(1, 8), 7 if venue % 3 else 4):
                left = 10 if venue == 11 else rnd.randint(0, 9)
                rows.append((len(rows), venue, dt.date(2024, 1, day), time, 10, left, "AVAILABLE", None, None, None))
    # Venue 10 is just like venue 9.
    rows = [r for r in rows if r[1] != 10] + [(r[0] + 500, 10, *r[2:]) for r in rows if r[1] == 9]
    rows += [(900, 12, None, "18:00:00", 10, 0, "SOLD_OUT", None, None, None), (901, 12, dt.date(2024, 1, 1), None, 10, 0, "SOLD_OUT", None, None, None)]
    return spark.createDataFrame(rows, RESERVATION_SLOTS).cache()


@pytest.fixture(scope="module")
def similarities(slots):
    profiles = {v: {(r["weekday"], r["reservation_time"]): r["preference_score"] for r in
                    demand_by_weekday_and_time(slots.where(f"venue_id = {v} AND reservation_date IS NOT NULL AND reservation_time IS NOT NULL")).collect()}
                for v in range(13)}
    length = {v: math.sqrt(sum(s * s for s in p.values())) for v, p in profiles.items()}
    return {(a, b): sum(s * profiles[b].get(c, 0) for c, s in profiles[a].items()) / length[a] / length[b]
            for a in profiles for b in profiles if a != b and length[a] and length[b]}


@pytest.mark.parametrize("threshold", [0.0, 0.3, 0.6, 0.9])
def test_equals_all_pairs(slots, similarities, threshold):
    rows = venue_comparables(slots, threshold).collect()
    got = {(r["venue_id"], r["comparable_venue_id"]): r["similarity"] for r in rows}
    assert got == pytest.approx({pair: s for pair, s in similarities.items() if round(s, 6) > threshold}, abs=1e-6)
    assert got and all(got[b, a] == s for (a, b), s in got.items())
    for venue in {r["venue_id"] for r in rows}:
        ranked = sorted((r["rank"], -r["similarity"], r["comparable_venue_id"]) for r in rows if r["venue_id"] == venue)
        assert [r[0] for r in ranked] == [*range(1, len(ranked) + 1)] and [r[1:] for r in ranked] == sorted(r[1:] for r in ranked)


def test_one_venue_or_none(slots):
    assert venue_comparables(slots.where("venue_id = 1")).count() == 0
    assert venue_comparables(slots.limit(0)).count() == 0
