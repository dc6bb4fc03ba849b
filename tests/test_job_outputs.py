"""Tables the jobs write: clean and quarantined rows, and updates for unknown slots."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from seatsense.plans import jobs
from seatsense.sources.tables import read_table


def _latest_run(spark, name, src):
    base = jobs._out(spark, name, src)
    runs = [os.path.join(base, d) for d in os.listdir(base.replace("file:", "")) if d.startswith("run-")]
    return max(runs, key=os.path.getmtime)


def test_validate_reservations_writes_clean_and_quarantine(spark, data_root):
    src = os.path.join(data_root, "odd")
    flags = jobs.validate_reservations_job(spark, src)
    folder = os.path.dirname(os.path.dirname(flags.inputFiles()[0].replace("file://", "")))
    clean = spark.read.parquet(os.path.join(folder, "valid=true"))
    quarantine = spark.read.parquet(os.path.join(folder, "valid=false"))
    total = read_table(spark, src, "reservations").count()
    assert clean.count() + quarantine.count() == total
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert {r[0] for r in quarantine.select("reason").distinct().collect()} <= {
        "no_status", "no_date", "no_party_size", "bad_party_size", "unknown_status"}


def test_validate_slots_writes_clean_and_quarantine(spark, data_root):
    src = os.path.join(data_root, "odd")
    flags = jobs.validate_slots_job(spark, src)
    folder = os.path.dirname(os.path.dirname(flags.inputFiles()[0].replace("file://", "")))
    quarantine = spark.read.parquet(os.path.join(folder, "valid=false"))
    assert quarantine.count() == flags.where("NOT valid").count() > 0


def test_unknown_slot_updates_quarantined_once(spark, data_root):
    src = os.path.join(data_root, "odd")
    jobs.merge_slot_updates_job(spark, src)
    quarantine = spark.read.parquet(_latest_run(spark, "slot_updates_quarantine", src))
    updates = read_table(spark, src, "slot_updates")
    slots = read_table(spark, src, "reservation_slots")
    expected = updates.join(slots.select("slot_id"), "slot_id", "left_anti").select("update_id").distinct()
    assert quarantine.count() == quarantine.select("update_id").distinct().count() == expected.count()
    assert quarantine.join(expected, "update_id", "left_anti").count() == 0
