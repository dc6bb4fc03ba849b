"""Venue suggestions against exact fractions over all guests and venues."""

from __future__ import annotations

import random
from fractions import Fraction

from seatsense.operators.suggestions import venue_suggestions

BOOKINGS, SLOTS = "user_id long, slot_id long, status string", "slot_id long, venue_id long"


def test_suggestions_equal_brute_force(spark):
    """Made-up visits of 80 guests to 25 venues, a few of them very popular, with many equal shares."""
    rnd = random.Random(6)
    slots = [(i, i % 25 + 100) for i in range(75)]
    rows = [(rnd.choice([None, *range(1, 80)]), rnd.choice([None, 999, *range(75), *[0, 1, 2] * 15]), rnd.choice(["SUCCESS", "success", "CANCELLED"]))
            for _ in range(600)]
    venue = dict(slots)
    seen: dict[int, set[int]] = {}
    for user, slot, status in rows:
        if user not in (None, 1) and slot in venue and status.upper() == "SUCCESS":
            seen.setdefault(user, set()).add(venue[slot])
    guests = {v: {u for u in seen if v in seen[u]} for v in venue.values()}
    want = set()
    for user, own in seen.items():
        scored = []
        for v in guests.keys() - own:
            share, because = min((-Fraction(len(guests[w] & guests[v]), len(guests[w])), w) for w in own)
            if share:
                scored.append((share, v, because))
        want |= {(user, i + 1, v, because, int(-share * 1000 + Fraction(1, 2)) / 10) for i, (share, v, because) in enumerate(sorted(scored)[:5])}
    bookings, places = spark.createDataFrame(rows, BOOKINGS), spark.createDataFrame(slots, SLOTS)
    got = [tuple(r) for r in venue_suggestions(bookings, places).collect()]
    assert len(got) == len(want) > 200 and set(got) == want
    assert venue_suggestions(bookings.limit(0), places).count() == 0
