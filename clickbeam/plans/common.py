"""Parameters shared by the named jobs."""

from __future__ import annotations

from pathlib import Path

from clickbeam.functions.time import utc

# The reporting period and the instant the dashboards are evaluated at.
RANGE_START = utc("2026-01-01 00:00:00")
RANGE_END = utc("2026-03-31 23:59:59")
AS_OF = utc("2026-03-31 23:59:59")
# Forecasts are made at this instant, so that what followed can be compared with them.
FORECAST_AS_OF = utc("2026-03-01 00:00:00")
SEED = "42"

SQL_DIR = Path(__file__).parent


def sql_text(name: str) -> str:
    """The SQL statement stored beside the jobs for job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available_sql() -> dict[str, str]:
    """Every stored statement, keyed by job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
