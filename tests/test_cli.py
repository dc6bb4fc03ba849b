"""The command line runs the report jobs end to end."""

from __future__ import annotations

import json
import os

from seatsense.__main__ import main


def test_report_file_and_job(spark, data_root, scratch, capsys):
    src = os.path.join(data_root, "sf0.001")
    path = os.path.join(scratch, "report.json")
    assert main(["report-file", src, path, "--as-of", "2026-01-01T09:00:00"]) == 0
    with open(path, encoding="utf-8") as f:
        doc = json.load(f)
    assert doc["generated_at"] == "2026-01-01 09:00:00"
    assert doc["report"]["insight"] in capsys.readouterr().out
    assert main(["job", "avg_party_size", src, "--rows", "1"]) == 0
    assert "avg_party_size" in capsys.readouterr().out
    assert main(["job", "no_such_job", src]) == 2


def test_daily_snapshot_command(spark, data_root, scratch, capsys):
    src = os.path.join(data_root, "sf0.001")
    folder = os.path.join(scratch, "analysis")
    assert main(["daily-snapshot", src, folder, "--as-of", "2026-01-02T00:00:00"]) == 0
    assert os.path.exists(os.path.join(folder, "run_date=2026-01-02", "analysis.json"))
