"""DuckDB statements that state what each query returns, one ``<query>.sql`` file each.

The statements read the tables as views named after them. Each is kept beside
the code of its query (operators, plans, streaming) as an independent
statement of the result, computed by a different engine, and the tests
compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


PACKAGES = ["seatsense.operators", "seatsense.plans", "seatsense.streaming"]


def reference_queries() -> dict[str, str]:
    """Query name to DuckDB SQL text, for every bundled ``.sql`` file."""
    out: dict[str, str] = {}
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
