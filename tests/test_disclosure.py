"""Published visitor statistics: merging of small groups."""

from __future__ import annotations

import datetime as dt

from seatsense.operators.disclosure import publishable_visitor_statistics


def test_small_groups_lose_gender_then_age_then_vanish(spark):
    """Made-up guests of one venue and month: six women and three men in their 20s, two men in their 30s, two of unknown age."""
    people = [("20s", "F")] * 6 + [("20대", "M")] * 3 + [("30", "M")] * 2 + [(None, None)] * 2
    users = spark.createDataFrame([(i + 2, *p) for i, p in enumerate(people)], "user_id long, age_group string, gender string")
    rows = [(i, i + 2, 7, dt.date(2024, 5, 1), 2, "SUCCESS") for i in range(len(people))]
    rows += [rows[0], (50, 2, 7, dt.date(2024, 5, 9), None, "success"), (51, 1, 7, dt.date(2024, 5, 1), 9, "SUCCESS"),
             (52, None, 7, dt.date(2024, 5, 1), 9, "SUCCESS"), (53, 3, 8, dt.date(2024, 5, 1), 9, "SUCCESS"), (54, 3, 99, None, 9, "SUCCESS")]
    bookings = spark.createDataFrame(rows, "reservation_id long, user_id long, slot_id long, reservation_date date, party_size int, status string")
    slots = spark.createDataFrame([(7, 70), (8, 80)], "slot_id long, venue_id long")

    def published(least: int) -> set[tuple]:
        return {tuple(r) for r in publishable_visitor_statistics(bookings, slots, users, least).collect()}

    assert published(5) == {(70, "2024-05", "20대", "여성", 6, 7, 12), (70, "2024-05", None, None, 7, 7, 14)}
    assert published(3) == {(70, "2024-05", "20대", "여성", 6, 7, 12), (70, "2024-05", "20대", "남성", 3, 3, 6), (70, "2024-05", None, None, 4, 4, 8)}
    assert published(14) == set()
    assert publishable_visitor_statistics(bookings.limit(0), slots, users).count() == 0
