"""Decisions on waiting bookings, against deciding them one after another."""

from __future__ import annotations

import datetime as dt
import random

from seatsense.operators.waiting import pending_booking_decisions

BOOKINGS = "reservation_id long, slot_id long, party_size int, status string, created_at timestamp_ntz"
SLOTS = "slot_id long, remaining_capacity int, status string"


def one_by_one(bookings: list[tuple], slots: list[tuple]) -> set[tuple]:
    free = {i: seats if seats and seats > 0 and (status or "").upper() == "AVAILABLE" else 0 for i, seats, status in slots}
    out = set()
    for i, slot, party, status, _ in sorted(bookings, key=lambda b: (b[4], b[0])):
        if (status or "").upper() == "PENDING":
            fits = slot in free and party is not None and 1 <= party <= free[slot]
            if fits:
                free[slot] -= party
            out.add((i, slot, party, fits, free.get(slot)))
    return out


def test_decisions_equal_one_after_another(spark):
    """Made-up bookings; most want the same slot, many were made at the same moment."""
    rnd = random.Random(2)
    slots = [(1, 300, "AVAILABLE"), (2, 7, "available"), (3, 9, "AVAILABLE "), (4, -2, "AVAILABLE"), (5, None, "AVAILABLE"), (6, 4, None),
             *[(i, rnd.randrange(12), "AVAILABLE") for i in range(7, 60)]]
    bookings = [(i, rnd.choice([1, 1, None, 99, 2, 3, 4, 5, 6, rnd.randrange(7, 60)]), rnd.choice([None, 0, -1, 400, *range(1, 9)]),
                 rnd.choice(["PENDING", "pending", "PENDING", "PENDING ", "SUCCESS", None]), dt.datetime(2024, 1, 1, 0, rnd.randrange(60)))
                for i in range(3000)]
    got = [tuple(r) for r in pending_booking_decisions(
        spark.createDataFrame(bookings, BOOKINGS), spark.createDataFrame(slots, SLOTS)).collect()]
    want = one_by_one(bookings, slots)
    assert len(got) == len(want) and set(got) == want
    assert min(left for *_, left in want if left is not None) == 0


def test_no_bookings_give_no_decisions(spark):
    assert pending_booking_decisions(spark.createDataFrame([], BOOKINGS), spark.createDataFrame([], SLOTS)).count() == 0
