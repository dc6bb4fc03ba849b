"""The nested report equals the standalone queries it is made of."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from seatsense.plans import jobs, report


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _rows(df, drop=()):
    return [tuple(v for k, v in r.asDict().items() if k not in drop) for r in df.collect()]


def test_full_report_sections(spark, folder):
    doc = jobs.full_report_job(spark, folder).first()
    assert [tuple(r) for r in doc["time_slot"]] == _rows(jobs.time_slot_preference_job(spark, folder),
                                                         drop=("reservation_time",))
    assert [tuple(r) for r in doc["day_slot"]] == _rows(jobs.weekday_preference_job(spark, folder))
    assert [tuple(r) for r in doc["monthly"]] == _rows(jobs.monthly_visitors_job(spark, folder))
    assert doc["generated_at"] == jobs.DEFAULT_AS_OF.strftime("%Y-%m-%d %H:%M:%S")


def test_customer_report_sections(spark, folder):
    rep = jobs.customer_report_job(spark, folder).first()
    assert [tuple(r) for r in rep["age_group"]] == _rows(jobs.age_distribution_job(spark, folder))
    assert [tuple(r) for r in rep["gender"]] == _rows(jobs.gender_distribution_job(spark, folder))
    assert [tuple(r) for r in rep["party_size_distribution"]] == _rows(
        jobs.party_size_distribution_job(spark, folder))
    assert rep["avg_party_size"] == jobs.avg_party_size_job(spark, folder).first()[0]
    insight = rep["insight"]
    top = jobs.top_age_group_job(spark, folder).first()["top_age"]
    size = jobs.top_party_size_job(spark, folder).first()["party_size"]
    assert insight.startswith(f"{top} 고객의 방문이 가장 많고, ") and f"{size}인 방문이에요." in insight
    full = jobs.full_report_job(spark, folder).first()["report"]
    assert full.asDict(recursive=True) == rep.asDict(recursive=True)


def test_backfill_last_day_equals_report_when_nothing_is_newer(spark, folder, scratch):
    day = dt.date(2030, 1, 1)
    from seatsense.plans import snapshots
    got = snapshots.snapshot_history_backfill(spark, folder, day, day, scratch).first()
    slots, books, users = snapshots.read_report_inputs(spark, folder)
    want = report.report_document(report.full_report(slots, books, users, dt.datetime(2030, 1, 1)), day).first()
    assert got["document"] == want["document"]
