"""Figures of published documents, and how they moved from day to day."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from seatsense.plans import jobs
from seatsense.plans.figures import figure_changes

LABELS = {"time_slot": "hour", "day_slot": "weekday", "monthly": "month", "age_group": "age_group", "gender": "gender",
          "party_size_distribution": "party_size"}


def figures(document: str) -> dict[tuple, float]:
    """Every number in one document, by section, label, occurrence and name."""
    data, out = json.loads(document), {}
    for section, rows in {**data, **data["report"]}.items():
        seen: dict = {}
        for row in rows if section in LABELS else []:
            label = row.pop(LABELS[section])
            label = None if label is None else str(label)
            seen[label] = seen.get(label, 0) + 1
            out |= {(section, label, seen[label], name): float(v) for name, v in row.items() if v is not None}
    return out | {("avg_party_size", None, 1, "avg_party_size"): float(data["report"]["avg_party_size"])}


def test_every_figure_of_the_backfilled_days(spark, data_root):
    documents = jobs.snapshot_history_backfill_job(spark, os.path.join(data_root, "odd"))
    days = {r["run_date"]: figures(r["document"]) for r in documents.collect()}
    expected = {}
    for day, found in days.items():
        before = days.get(day - dt.timedelta(days=1), {})
        expected |= {(day, *key): (v, round(v - before[key], 1) if key in before else None) for key, v in found.items()}
    got = {tuple(r)[:5]: (r["value"], r["change"]) for r in figure_changes(documents).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == v and (got[k][1] == c or abs(got[k][1] - c) < 1e-9) for k, (v, c) in expected.items())
    assert any(key[3] == 2 for key in got)


def test_equal_labels_and_missing_days(spark):
    def document(day, *scores):
        rows = [{"hour": "18시", "avg_occupancy": s, "sold_out_rate": None, "preference_score": 1.0} for s in scores]
        return dt.date(2025, 1, day), json.dumps({"time_slot": rows, "report": {"avg_party_size": 2.0}})

    documents = spark.createDataFrame([document(1, 10.0, 20.0), document(2, 10.3, 20.0), document(4, 5.0)], "run_date date, document string")
    got = figure_changes(documents).where(F.col("measure") == "avg_occupancy").orderBy("run_date", "occurrence")
    assert [(r["run_date"].day, r["occurrence"], r["value"], r["change"]) for r in got.collect()] == [
        (1, 1, 10.0, None), (1, 2, 20.0, None), (2, 1, 10.3, 0.3), (2, 2, 20.0, 0.0), (4, 1, 5.0, None)]
    assert figure_changes(documents.limit(0)).count() == 0
