"""Overlapping bookings of one guest, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations

from seatsense.operators.overlaps import double_booked_guests

SCHEMA = ("reservation_id long, user_id long, slot_id long, reservation_date date, reservation_time string, "
          "party_size int, status string")


def test_pairs_equal_a_comparison_of_all_bookings(spark):
    """Made-up bookings of three guests within three days, so that many overlap, some across midnight."""
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1, 2, 3, 4, None]), rnd.choice([7, 8, None]), rnd.choice([dt.date(2024, 1, d) for d in (1, 2, 3)] + [None]),
             rnd.choice([f"{rnd.randrange(24):02}:{rnd.choice(['00', '30'])}:00", "25:00:00", None] if i % 9 == 0 else
                        [f"{rnd.randrange(24):02}:{rnd.choice(['00', '30'])}:00"]), 2, rnd.choice(["SUCCESS", "SUCCESS", "CANCEL", None]))
            for i in range(300)]
    good = [(dt.datetime.combine(r[3], dt.time.fromisoformat(r[4])), *r[:3]) for r in rows
            if r[1] not in (1, None) and r[3] and r[4] and r[4] != "25:00:00" and r[6] == "SUCCESS"]
    for minutes in (120, 45):
        want = {(a[2], a[1], b[1], int((b[0] - a[0]).total_seconds()), a[3] is not None and a[3] == b[3])
                for a, b in permutations(good, 2) if a[2] == b[2] and a[:2] < b[:2] and b[0] - a[0] < dt.timedelta(minutes=minutes)}
        got = [tuple(r) for r in double_booked_guests(spark.createDataFrame(rows, SCHEMA), minutes).collect()]
        assert len(got) == len(set(got)) and set(got) == want and any(a for *_, a in want)


def test_no_bookings_give_no_pairs(spark):
    assert double_booked_guests(spark.createDataFrame([], SCHEMA)).count() == 0
