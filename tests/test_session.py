"""A local session without a configured checkpoint folder still runs jobs that write."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from seatsense.plans import jobs
from seatsense.session import work_dir
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
assert spark.conf.get("spark.checkpoint.dir", None) is None
src = sys.argv[1]
print("rows", jobs.age_distribution_job(spark, src).count(), jobs.dedupe_reservations_job(spark, src).count())
print("work", work_dir(spark) == work_dir(spark))
"""


def test_local_session_without_checkpoint_setting(data_root, scratch):
    conf_dir = os.path.join(scratch, "conf")  # an empty Spark configuration folder
    os.makedirs(conf_dir)
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir, PYTHONPATH=REPO)
    result = subprocess.run([sys.executable, "-c", SCRIPT, os.path.join(data_root, "sf0.001")],
                            env=env, cwd=scratch, capture_output=True, text=True, timeout=300)
    assert result.returncode == 0, result.stderr[-2000:]
    assert "rows " in result.stdout and "work True" in result.stdout
