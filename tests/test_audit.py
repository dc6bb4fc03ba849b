"""The audit of source tables lists every column, also of empty tables."""

from __future__ import annotations

from seatsense.operators.audit import source_table_audit


def test_counts_and_dangling_references(spark):
    tables = {
        "users": spark.createDataFrame([(1, "20s"), (2, " 　"), (3, None), (3, "")], "user_id long, age_group string"),
        "reservations": spark.createDataFrame([(1, 1, 5), (1, 1, 5), (2, 9, None), (3, None, 5)], "reservation_id long, user_id long, slot_id long"),
        "reservation_slots": spark.createDataFrame([], "slot_id long"),
        "slot_updates": spark.createDataFrame([], "update_id long, slot_id long"),
    }
    assert {tuple(r) for r in source_table_audit(tables).collect()} == {
        ("users", "user_id", 4, 0, 0, 3, None), ("users", "age_group", 4, 1, 2, 3, None),
        ("reservations", "reservation_id", 4, 0, 0, 3, None), ("reservations", "user_id", 4, 1, 0, 2, 1),
        ("reservations", "slot_id", 4, 1, 0, 1, 3), ("reservation_slots", "slot_id", 0, 0, 0, 0, None),
        ("slot_updates", "update_id", 0, 0, 0, 0, None), ("slot_updates", "slot_id", 0, 0, 0, 0, 0)}
