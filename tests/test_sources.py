"""Readers and writers: schema checks, JDBC range reads, dated snapshots and the local file."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from seatsense.plans import snapshots
from seatsense.plans.report import full_report
from seatsense.sources.schemas import RESERVATION_SLOTS
from seatsense.sources.tables import MissingColumnError, conform, read_jdbc_table, read_table


def test_read_table_declares_types_and_prunes(spark, data_root):
    df = read_table(spark, os.path.join(data_root, "sf0.001"), "reservation_slots",
                    ["slot_id", "reservation_time", "created_at"])
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "timestamp_ntz"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<slot_id:bigint,reservation_time:string,created_at:timestamp_ntz>" in plan


def test_missing_column_fails_before_reading(spark):
    df = spark.createDataFrame([(1, "18:00:00")], "slot_id bigint, reservation_time string")
    with pytest.raises(MissingColumnError, match="max_capacity"):
        conform(df, RESERVATION_SLOTS, "reservation_slots")


def _derby_table(spark, url, name, ddl, rows):
    """Create and fill a table in an in-memory Derby database through plain JDBC.

    The database lives inside this process; no server is started.
    """
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName("org.apache.derby.iapi.jdbc.AutoloadedDriver")
    conn = jvm.java.sql.DriverManager.getConnection(url)
    conn.createStatement().execute(f"CREATE TABLE {name} ({', '.join(f'{c} {t}' for c, t in ddl)})")
    ps = conn.prepareStatement(f"INSERT INTO {name} VALUES ({', '.join('?' * len(ddl))})")
    codes = {"BIGINT": -5, "INT": 4, "DATE": 91, "TIMESTAMP": 93}
    for row in rows:
        for i, ((_, t), v) in enumerate(zip(ddl, row), start=1):
            if v is None:
                ps.setNull(i, codes.get(t, 12))
            elif t == "BIGINT":
                ps.setLong(i, v)
            elif t == "INT":
                ps.setInt(i, v)
            else:
                ps.setString(i, str(v))
        ps.addBatch()
    ps.executeBatch()
    conn.close()


SLOT_DDL = [("slot_id", "BIGINT"), ("venue_id", "BIGINT"), ("reservation_date", "DATE"),
            ("reservation_time", "VARCHAR(64)"), ("max_capacity", "INT"), ("remaining_capacity", "INT"),
            ("status", "VARCHAR(64)"), ("created_at", "TIMESTAMP"), ("updated_at", "TIMESTAMP")]


def test_jdbc_round_trip_in_parallel_ranges(spark, data_root):
    url = f"jdbc:derby:memory:seatsense{uuid.uuid4().hex[:8]};create=true"
    cols = [c for c, _ in SLOT_DDL]
    src = read_table(spark, os.path.join(data_root, "odd"), "reservation_slots", cols)
    rows = src.orderBy("slot_id").collect()[:300]
    _derby_table(spark, url, "reservation_slots", SLOT_DDL, [tuple(r) for r in rows])
    back = read_jdbc_table(spark, url, "reservation_slots", columns=cols, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in src.schema.fields]
    assert sorted(back.collect()) == sorted(rows)


def test_jdbc_missing_column_fails_early(spark):
    url = f"jdbc:derby:memory:seatsense{uuid.uuid4().hex[:8]};create=true"
    _derby_table(spark, url, "users", [("user_id", "BIGINT"), ("age_group", "VARCHAR(32)")], [(1, "20s")])
    with pytest.raises(MissingColumnError, match="gender"):
        read_jdbc_table(spark, url, "users", columns=["user_id", "age_group", "gender"])


def test_dated_snapshot_rerun_replaces_only_that_day(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    slots, books, users = snapshots.read_report_inputs(spark, src)
    folder = os.path.join(scratch, "analysis")
    day1, day2 = dt.datetime(2026, 1, 1, 0, 0), dt.datetime(2026, 1, 2, 0, 0)
    snapshots.publish_daily_snapshot(slots, books, users, day1, folder)
    snapshots.publish_daily_snapshot(slots, books, users, day2, folder)
    later = dt.datetime(2026, 1, 2, 12, 0)
    out = snapshots.publish_daily_snapshot(slots, books, users, later, folder).collect()
    assert len(out) == 1 and out[0]["run_date"] == dt.date(2026, 1, 2)
    doc = json.loads(out[0]["document"])
    assert doc["generated_at"] == "2026-01-02 12:00:00"
    assert list(doc) == ["generated_at", "time_slot", "day_slot", "monthly", "report"]
    days = sorted(d for d in os.listdir(folder) if d.startswith("run_date="))
    assert days == ["run_date=2026-01-01", "run_date=2026-01-02"]
    first = snapshots.read_dated_snapshot(spark, folder).where(F.col("run_date") == "2026-01-01").first()
    assert json.loads(first["document"])["generated_at"] == "2026-01-01 00:00:00"


def test_snapshot_document_parses_to_report_row(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    slots, books, users = snapshots.read_report_inputs(spark, src)
    as_of = dt.datetime(2026, 1, 1)
    doc = json.loads(snapshots.publish_daily_snapshot(slots, books, users, as_of, scratch).first()["document"])
    row = full_report(slots, books, users, as_of).first().asDict(recursive=True)
    assert doc == json.loads(json.dumps(row, ensure_ascii=False))
    assert doc["time_slot"][0]["hour"] is None  # NULL labels are written as null


def test_local_report_file_replaces_file(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "report.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write("old content")
    row = snapshots.local_report_file(spark, src, dt.datetime(2026, 1, 1), path).first()
    with open(path, encoding="utf-8") as f:
        text = f.read()
    doc = json.loads(text)
    assert row["path"] == path and row["insight"] == doc["report"]["insight"]
    assert "고객의 방문이 가장 많고" in text  # non-ASCII text is not escaped


def test_backfill_equals_report_on_rows_created_by_each_date(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    start, end, at = dt.date(2024, 3, 1), dt.date(2024, 3, 4), dt.time(9, 30)
    got = {r["run_date"]: json.loads(r["document"]) for r in
           snapshots.snapshot_history_backfill(spark, src, start, end, scratch, at).collect()}
    assert sorted(got) == [start + dt.timedelta(days=i) for i in range(4)]
    slots = read_table(spark, src, "reservation_slots")
    books = read_table(spark, src, "reservations")
    users = read_table(spark, src, "users")
    for day, doc in got.items():
        as_of = dt.datetime.combine(day, at)
        cut = F.lit(as_of).cast("timestamp_ntz")

        def by(df):
            return df.where(F.col("created_at").isNull() | (F.col("created_at") <= cut))
        row = full_report(by(slots), by(books), by(users), as_of).first().asDict(recursive=True)
        assert doc == json.loads(json.dumps(row, ensure_ascii=False))
