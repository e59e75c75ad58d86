"""DuckDB statements that state what some jobs return, over views named after
the tables (``weather_observations``, ``stations``, ``observation_updates``,
``load_requests``, ``observation_payloads``, ``station_payloads``).

Each statement lives in ``sql/<job name>.sql`` and uses the jobs' default
parameters (reporting instant 2024-01-31 00:00 UTC, 7 trailing days, k = 3).
They are written for brute-force clarity, not speed, and serve as test
oracles for the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def load(name: str) -> str:
    """The statement stating what job ``name`` returns."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
