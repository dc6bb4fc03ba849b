"""Models: held-out quality on planted signals, coverage of every row, skew-safe features."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from seatsense.sources.schemas import RESERVATIONS, USERS


def _bookings_with_signal(spark, n=4000, seed=3):
    # Made-up bookings: long lead times are much more likely to end as no-shows.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lead = rnd.randint(0, 60)
        risky = rnd.random() < (0.8 if lead > 30 else 0.1)
        created = dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)
        visit = (created + dt.timedelta(days=lead)).date()
        status = "NO_SHOW" if risky else "SUCCESS"
        user = 1 if i % 3 == 0 else 100 + i % 50
        rows.append((i, user, i % 40, visit, "18:00:00", 2, status, created, None, None))
    return spark.createDataFrame(rows, RESERVATIONS)


def test_user_table_schema_is_declared():
    assert [f.name for f in USERS.fields][:3] == ["user_id", "age_group", "gender"]
