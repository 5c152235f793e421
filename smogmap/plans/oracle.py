"""Independent SQL statements of what some queries return, for cross-checking.

Each statement lives in ``smogmap/operators/sql/<query>.sql`` and runs in
DuckDB over the input tables registered as views under their names; the
tests compare it with the Spark query row for row.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped with the package."""
    folder = resources.files("smogmap.operators").joinpath("sql")
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
