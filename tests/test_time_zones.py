"""Points in time keep their value whatever zone the machine is in."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

SCRIPT = """
import datetime as dt
from seatsense.functions.calendar import timestamp_literal
from seatsense.session import local_session
spark = local_session(cores=1)
print("got", spark.range(1).select(timestamp_literal(dt.datetime(2026, 1, 1)).cast("string")).first()[0])
"""


@pytest.mark.parametrize("zone", ["Asia/Seoul", "America/New_York"])
def test_literal_does_not_move_with_the_zone(zone):
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=os.environ | {"TZ": zone}, capture_output=True, text=True, timeout=120)
    assert "got 2026-01-01 00:00:00" in done.stdout
