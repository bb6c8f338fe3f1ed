"""DuckDB SQL that states what some queries return, straight from the raw
tables (registered as views under their own names). Used by the tests to
check the Spark plans against an independent formulation."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

SQL_FILES = {
    "read_event_ids": "sources/read_event_ids.sql",
    "batch_event_ids": "sources/batch_event_ids.sql",
    "call_outcomes": "operators/call_outcomes.sql",
    "endpoint_error_rates": "operators/endpoint_error_rates.sql",
    "late_capture_report": "operators/late_capture_report.sql",
    "latest_open_run": "plans/latest_open_run.sql",
    "events_not_returned": "plans/events_not_returned.sql",
    "throttling_by_load": "operators/throttling_by_load.sql",
    "failing_runs": "operators/failing_runs.sql",
    "run_duration_drift": "plans/run_duration_drift.sql",
    "resume_open_run": "plans/resume_open_run.sql",
}


def sql(name: str) -> str:
    return (_HERE / SQL_FILES[name]).read_text()


def all_sql() -> dict[str, str]:
    return {name: sql(name) for name in SQL_FILES}
