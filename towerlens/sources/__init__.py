"""Reading the warehouse tables and writing job outputs."""

from towerlens.sources.tables import (
    TABLES,
    as_date_value,
    latest_snapshot,
    read_csv,
    read_monthly,
    read_table,
    scan_dates,
)
from towerlens.sources.queries import run_query

__all__ = [
    "TABLES",
    "as_date_value",
    "latest_snapshot",
    "read_csv",
    "read_monthly",
    "read_table",
    "scan_dates",
    "run_query",
]
