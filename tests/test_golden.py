"""Hand-worked cases for the report's exact rules: rounding, NULL groups, ties and labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seatsense.functions.labels import (clean_double, clean_integer, normalize_age_label,
                                        normalize_gender_label)
from seatsense.operators import bookings, customers, demand
from seatsense.operators.customers import clean_integer_column
from seatsense.plans import report
from seatsense.plans.report import full_report
from seatsense.sources.schemas import RESERVATIONS, RESERVATION_SLOTS, USERS

D = dt.date


def T(h, m, s=0):
    return dt.datetime(2023, 12, 25, h, m, s)


# Made-up slots, bookings and users, each row chosen to hit one rule of the report.
SLOT_ROWS = [
    (1, 1, D(2024, 1, 1), "18:00:00", 10, 0, "SOLD_OUT", T(9, 0), T(13, 30), None),
    (2, 1, D(2024, 1, 2), "18:00:00", 40, 30, "AVAILABLE", T(9, 0), T(9, 10), None),
    (3, 1, D(2024, 1, 7), "18:00:00", 0, 0, "AVAILABLE", T(9, 0), T(9, 0), None),
    (4, 1, D(2024, 1, 1), "18:30:00", 10, 0, "SOLD_OUT", T(9, 0), T(19, 0), None),
    (5, 1, D(2024, 1, 2), "18:30:00", 10, 0, "sold_out", T(9, 0), None, None),
    (6, 1, D(2024, 1, 7), "12:00:00", 10, 0, "SOLD_OUT", T(9, 0), T(8, 6), None),
    (7, 1, D(2024, 1, 3), "13:00:00", 10, 15, "AVAILABLE", T(9, 0), T(9, 0), None),
    (8, 1, D(2024, 1, 4), "14:00:00", 80, 57, "AVAILABLE", T(9, 0), T(9, 0), None),
    (9, 1, D(2024, 1, 5), "15:00:00", 10, 0, "SOLD_OUT", T(9, 0, 59), T(9, 1, 58), None),
    (10, 1, D(2024, 1, 6), "16:00:00", 100, 97, "AVAILABLE", T(9, 0), T(9, 0), None),
    (11, 2, None, None, 0, 0, None, None, None, None),
]

TIME_ROWS = [
    (None, None, 0.0, 0.0, 0.0),
    ("12:00:00", "12시", 100.0, 100.0, 10.2),
    ("13:00:00", "13시", -50.0, 0.0, 0.0),
    ("14:00:00", "14시", 28.8, 0.0, 1.4),
    ("15:00:00", "15시", 100.0, 100.0, 10.0),
    ("16:00:00", "16시", 3.0, 0.0, 0.1),
    ("18:00:00", "18시", 62.5, 33.3, 4.5),
    ("18:30:00", "18시", 100.0, 100.0, 8.0),
]

DAY_ROWS = [
    (None, 0.0, 0.0, 0.0),
    ("월", 100.0, 100.0, 8.5),
    ("화", 62.5, 50.0, 4.6),
    ("수", -50.0, 0.0, 0.0),
    ("목", 28.8, 0.0, 1.4),
    ("금", 100.0, 100.0, 10.0),
    ("토", 3.0, 0.0, 0.1),
    ("일", 100.0, 50.0, 7.6),
]

BOOKING_ROWS = [
    (D(2024, 1, 5), 2, "SUCCESS"), (D(2024, 1, 20), 2, "SUCCESS"), (D(2024, 1, 21), 4, "success"),
    (D(2024, 1, 22), 6, "CANCELLED"), (D(2024, 2, 10), 8, "CANCELLED"), (D(2024, 3, 1), 4, "SUCCESS"),
    (D(2024, 3, 2), 5, None), (D(2024, 4, 1), None, "SUCCESS"), (None, 1, "SUCCESS"),
]

USER_ROWS = [("20대", "M"), ("20s", "male"), (" 20-29", "남"), ("30대", "F"), ("30대", "f"),
             ("30대", " Female"), ("25", "여성"), ("100", "other"), (None, None)]


@pytest.fixture()
def slots(spark):
    return spark.createDataFrame(SLOT_ROWS, RESERVATION_SLOTS)


@pytest.fixture()
def booking_table(spark):
    rows = [(i, None, None, d, None, p, s, dt.datetime(2023, 1, 1), None, None)
            for i, (d, p, s) in enumerate(BOOKING_ROWS)]
    return spark.createDataFrame(rows, RESERVATIONS)


@pytest.fixture()
def users(spark):
    rows = [(i, a, g, "app", dt.datetime(2023, 1, 1)) for i, (a, g) in enumerate(USER_ROWS)]
    return spark.createDataFrame(rows, USERS)


def test_time_slot_preference(slots):
    assert [tuple(r) for r in demand.time_slot_preference(slots).collect()] == TIME_ROWS


def test_weekday_preference(slots):
    assert [tuple(r) for r in demand.weekday_preference(slots).collect()] == DAY_ROWS


def test_report_by_venue_matches_whole_table_sections(slots):
    row = demand.report_by_venue(slots.where("venue_id = 1")).first()
    assert [tuple(r) for r in row["time_slot"]] == [r[1:] for r in TIME_ROWS[1:]]
    assert [tuple(r) for r in row["day_slot"]] == DAY_ROWS[1:]


def test_slot_metrics_speed_and_minutes(slots):
    m = {r["slot_id"]: r for r in demand.slot_metrics(slots).collect()}
    assert m[1]["speed"] == 50.0 and m[1]["sellout_minutes"] == 270
    assert m[9]["sellout_minutes"] == 0 and m[9]["speed"] == 100.0
    assert m[6]["sellout_minutes"] == -54 and m[6]["speed"] == pytest.approx(110.0)
    assert m[5]["sold_out"] == 1 and m[5]["sellout_minutes"] is None and m[5]["speed"] == 0.0
    assert m[3]["occupancy"] is None and m[7]["occupancy"] == -50.0


def test_monthly_visitors(booking_table):
    got = [tuple(r) for r in bookings.monthly_visitors(booking_table).collect()]
    assert got == [(None, 1), ("2024-01", 8), ("2024-03", 4), ("2024-04", 0)]


def test_party_size_distribution(booking_table):
    got = [tuple(r) for r in bookings.party_size_distribution(booking_table).collect()]
    assert got == [(2, 2, 33.3), (4, 2, 33.3), (0, 1, 16.7), (1, 1, 16.7)]


def test_avg_and_top_party_size(booking_table):
    assert bookings.avg_party_size(booking_table).first()[0] == 2.6
    assert tuple(bookings.top_party_size(booking_table).first()) == (2, 2)


def test_age_distribution(users):
    got = [tuple(r) for r in customers.age_distribution(users).collect()]
    assert got == [("10대", 11.1), ("20대", 33.3), ("25", 11.1), ("30대", 33.3), ("None", 11.1)]


def test_gender_distribution(users):
    got = [tuple(r) for r in customers.gender_distribution(users).collect()]
    assert got == [("NONE", 11.1), ("OTHER", 11.1), ("남성", 33.3), ("여성", 44.4)]


def test_customer_insight(users, booking_table):
    assert report.customer_insight(users, booking_table).first()[0] == (
        "20대 고객의 방문이 가장 많고, 여성 고객 비율이 높은 편이에요. 가장 많은 예약은 2인 방문이에요.")


def test_round_then_merge(spark):
    u = spark.createDataFrame([(1, None, g, None, None) for g in ["M", "male", "F"]], USERS)
    got = dict(tuple(r) for r in customers.gender_distribution(u).collect())
    assert got == {"남성": 66.6, "여성": 33.3}


@pytest.mark.parametrize("raw,label", [
    ("60+", "60대"), ("under 20", "20대"), ("2000", "20대"), ("100대", "10대"), ("20 대", "20대"),
    ("25대", "25대"), ("15-20", "15-20"), ("7", "7"), ("", ""), ("２０대", "２０대"), (None, "None"),
    ("　 30s\t", "30대"),
])
def test_age_labels(spark, raw, label):
    df = spark.createDataFrame([(raw,)], "x string")
    out = df.select(normalize_age_label(F.col("x")).alias("y"))
    assert out.first()[0] == label
    again = out.select(normalize_age_label(F.col("y"))).first()[0]
    assert again == label


@pytest.mark.parametrize("raw,label", [
    ("M", "남성"), (" male ", "남성"), ("남", "남성"), ("F", "여성"), ("Female", "여성"), ("여", "여성"),
    ("Other", "OTHER"), ("", ""), ("ｍ", "Ｍ"), (None, "NONE"), ("N/A", "N/A"),
])
def test_gender_labels(spark, raw, label):
    df = spark.createDataFrame([(raw,)], "x string")
    out = df.select(normalize_gender_label(F.col("x")).alias("y"))
    assert out.first()[0] == label
    assert out.select(normalize_gender_label(F.col("y"))).first()[0] == label


def _python_float(text):
    if text is None:
        return 0.0
    try:
        v = float(text)
    except ValueError:
        return 0.0
    return 0.0 if v != v else v


def _python_int(text):
    if text is None:
        return 0
    try:
        v = int(text)
    except ValueError:
        return 0
    return v if -2**63 <= v < 2**63 else 0


COERCE_CASES = [None, "", "x", "3.7", "-3.7", "12", " 40 ", "+5", "1_000", "1__0", "_1", "1e3", "1E-2",
                ".5", "5.", "inf", "-Infinity", "nan", "NaN", "２０", "٣", "0x10", "1d", "30-39", "20대",
                "99999999999999999999", "-9223372036854775808", "9223372036854775808", " 7 "]


def test_clean_double_matches_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(COERCE_CASES)], "i int, x string")
    got = {r["i"]: r["v"] for r in df.select("i", clean_double(F.col("x")).alias("v")).collect()}
    for i, t in enumerate(COERCE_CASES):
        assert got[i] == _python_float(t), t


def test_clean_integer_matches_python(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(COERCE_CASES)], "i int, x string")
    got = {r["i"]: r["v"] for r in df.select("i", clean_integer(F.col("x")).alias("v")).collect()}
    for i, t in enumerate(COERCE_CASES):
        assert got[i] == _python_int(t), t


@pytest.mark.parametrize("type_", ["float", "double", "decimal(12,3)"])
def test_numbers_lose_their_fraction(spark, type_):
    values = {0: 3.7, 1: 2.0, 2: -3.7, 3: None, 4: 0.0}
    df = spark.createDataFrame(list(values.items()), "user_id int, x double").withColumn("x", F.col("x").cast(type_))
    got = {r["user_id"]: r["value"] for r in clean_integer_column(df, "x", default=-1).collect()}
    assert got == {i: -1 if v is None else int(v) for i, v in values.items()}


def test_numbers_without_an_integer_give_the_default(spark):
    df = spark.createDataFrame([(0, float("nan")), (1, float("inf")), (2, -1e30)], "user_id int, x double")
    assert {r["value"] for r in clean_integer_column(df, "x", default=7).collect()} == {7}


@pytest.mark.parametrize("male,female,text", [
    (50.4, 49.6, "남녀 고객이 고르게 방문하고 있어요."),
    (50.5, 49.5, "남성 고객 비율이 높은 편이에요."),
    (32.3, 31.3, "남녀 고객이 고르게 방문하고 있어요."),
    (0.0, 0.0, "남녀 고객이 고르게 방문하고 있어요."),
    (10.0, 60.0, "여성 고객 비율이 높은 편이에요."),
])
def test_gender_balance(spark, male, female, text):
    df = spark.createDataFrame([(male, female)], "m double, f double")
    assert df.select(customers.gender_balance(F.col("f"), F.col("m"))).first()[0] == text


def test_empty_tables_give_one_report_row(spark):
    slots = spark.createDataFrame([], RESERVATION_SLOTS)
    books = spark.createDataFrame([], RESERVATIONS)
    users = spark.createDataFrame([], USERS)
    row = full_report(slots, books, users, dt.datetime(2026, 1, 1, 9, 30)).collect()
    assert len(row) == 1
    r = row[0]
    assert r["generated_at"] == "2026-01-01 09:30:00"
    assert r["time_slot"] == [] and r["day_slot"] == [] and r["monthly"] == []
    rep = r["report"]
    assert rep["age_group"] == [] and rep["gender"] == [] and rep["party_size_distribution"] == []
    assert rep["avg_party_size"] == 0.0
    assert rep["insight"] == ("고객 고객의 방문이 가장 많고, 남녀 고객이 고르게 방문하고 있어요. "
                              "다양한 인원대로 방문하고 있어요.")


def test_full_report_sections_agree_with_single_queries(slots, booking_table, users):
    r = full_report(slots, booking_table, users, dt.datetime(2026, 1, 1)).first()
    assert [tuple(x) for x in r["time_slot"]] == [t[1:] for t in TIME_ROWS]
    assert [tuple(x) for x in r["day_slot"]] == DAY_ROWS
    assert [tuple(x) for x in r["monthly"]] == [(None, 1), ("2024-01", 8), ("2024-03", 4), ("2024-04", 0)]
    rep = r["report"]
    assert [tuple(x) for x in rep["party_size_distribution"]] == [
        (2, 2, 33.3), (4, 2, 33.3), (0, 1, 16.7), (1, 1, 16.7)]
    assert rep["avg_party_size"] == 2.6
    assert rep["insight"].startswith("20대 고객의 방문이 가장 많고")
