"""Declared schemas, table readers and snapshot writers."""

from dwelltide.sources.schemas import SCHEMAS, RAW_LINE_SCHEMA, RAW_BATCH_TYPE
from dwelltide.sources.tables import (
    read_table, read_raw_lines_json, read_cohort, read_history_days, history_day_paths,
    select_days, recent_hours, write_snapshot,
)

__all__ = [
    "SCHEMAS", "RAW_LINE_SCHEMA", "RAW_BATCH_TYPE", "read_table", "read_raw_lines_json",
    "read_cohort", "read_history_days", "history_day_paths", "select_days",
    "recent_hours", "write_snapshot",
]
