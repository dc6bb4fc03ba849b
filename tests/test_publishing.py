"""Tables published at a fixed place, and the lookups behind them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seatsense.operators.lookups import look_up
from seatsense.plans.publishing import publish_current_bookings, publish_tables, read_published
from seatsense.sources.tables import read_table


def test_readers_see_the_last_complete_version(spark, scratch):
    root = os.path.join(scratch, "tables")
    with pytest.raises(FileNotFoundError):
        read_published(spark, root, "numbers")

    def numbers(n):
        def build(write):
            written = write("numbers", spark.range(n))
            write("total", written.agg(F.sum("id").alias("total")))
        return build

    def broken(write):
        write("numbers", spark.range(99))
        write("total", spark.range(3).select(F.raise_error(F.lit("stopped half way"))))

    assert publish_tables(spark, root, numbers(4)) == 0
    with pytest.raises(Exception, match="stopped half way"):
        publish_tables(spark, root, broken)
    assert (read_published(spark, root, "numbers").count(), read_published(spark, root, "total").first()[0]) == (4, 6)
    assert publish_tables(spark, root, numbers(5)) == 1
    assert (read_published(spark, root, "numbers").count(), read_published(spark, root, "total").first()[0]) == (5, 10)


def test_a_version_is_published_once(spark, scratch):
    root = os.path.join(scratch, "tables")

    def overtaken(write):
        write("numbers", spark.range(1))
        publish_tables(spark, root, lambda other: other("numbers", spark.range(2)))

    with pytest.raises(Exception, match="(?i)exist"):
        publish_tables(spark, root, overtaken)
    assert read_published(spark, root, "numbers").count() == 2


def test_rerun_changes_no_row_and_order_of_arrival_does_not_matter(spark, data_root, scratch):
    slots, bookings, users, changes, updates = (read_table(spark, os.path.join(data_root, "odd"), name) for name in (
        "reservation_slots", "reservations", "users", "reservation_changes", "slot_updates"))
    root = os.path.join(scratch, "current")
    first = publish_current_bookings(spark, slots, bookings, users, changes, updates, root).collect()
    twice = changes.unionByName(changes).orderBy(F.rand(3))
    again = publish_current_bookings(spark, slots, bookings, users, twice, updates.orderBy(F.rand(3)), root).collect()

    def in_order(rows):
        return sorted(map(repr, rows))

    assert in_order(first) == in_order(again)
    assert len(first) == read_published(spark, root, "bookings").count()


def test_look_up_equals_a_plain_join(spark):
    """Made-up rows: one key holds half of them, one unknown key and NULL a fifth each."""
    keys = [7] * 1500 + [-5] * 600 + [None] * 600 + [*range(300)]
    rows = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row long, key long").repartition(4)
    table = spark.createDataFrame([(k, f"v{k}", None if k % 2 else k) for k in range(250)], "key long, name string, half long")
    got = look_up(rows, table, "key", "row")
    assert got.columns == ["row", "key", "name", "half"]
    assert sorted(got.collect()) == sorted(rows.join(table, "key", "left").select("row", "key", "name", "half").collect())
    assert look_up(rows.limit(0), table, "key", "row").count() == 0
