"""Order-dependent helpers give exact answers when one key holds a large share of the rows."""

from __future__ import annotations

import datetime as dt
import random

from seatsense.operators.sequences import max_before, next_in_group

T0 = dt.datetime(2024, 1, 1)


def _rows(seed=1, n=3000):
    # Made-up log: booking 1 holds about 40% of all rows; some rows are delivered twice.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 200)
        at = T0 + dt.timedelta(minutes=rnd.randint(0, 5000))
        rows.append((i, key, at, T0 + dt.timedelta(minutes=i)))
    rows += [rows[j] for j in rnd.sample(range(n), 150)]
    return rows


def test_next_in_group_with_a_hot_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "change_id long, reservation_id long, changed_at timestamp_ntz, "
                                     "ingested_at timestamp_ntz")
    got = {r["change_id"]: r["nxt"] for r in next_in_group(
        df, "reservation_id", ["changed_at", "change_id"], "changed_at", "nxt", partitions=9,
        drop_repeats_of="change_id").collect()}
    distinct = sorted(set(rows), key=lambda r: (r[1], r[2], r[0]))
    expected = {}
    for a, b in zip(distinct, distinct[1:] + [None]):
        expected[a[0]] = b[2] if b is not None and b[1] == a[1] else None
    assert got == expected


def test_max_before_in_arrival_order(spark):
    rows = sorted(set(_rows(seed=2)), key=lambda r: (r[3], r[0]))
    df = spark.createDataFrame(rows, "change_id long, reservation_id long, changed_at timestamp_ntz, "
                                     "ingested_at timestamp_ntz")
    got = {r["change_id"]: r["seen"] for r in
           max_before(df, ["ingested_at", "change_id"], "changed_at", "seen", partitions=7).collect()}
    running, expected = None, {}
    for r in rows:
        expected[r[0]] = running
        running = r[2] if running is None else max(running, r[2])
    assert got == expected
