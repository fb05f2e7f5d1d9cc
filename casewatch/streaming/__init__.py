"""Structured Streaming: running and windowed counts of case messages, and their sinks."""

from casewatch.streaming.counts import (
    dept_leaderboard,
    order_window_updates,
    running_dept_counts,
    severity_window_counts,
    sliding_severity_counts,
    tumbling_severity_counts,
    with_event_time,
    with_lateness,
    with_processing_time,
)
from casewatch.streaming.sinks import (
    await_drained,
    latest_updates,
    write_appends,
    write_snapshots,
    write_updates,
)

__all__ = [
    "await_drained",
    "dept_leaderboard",
    "latest_updates",
    "order_window_updates",
    "running_dept_counts",
    "severity_window_counts",
    "sliding_severity_counts",
    "tumbling_severity_counts",
    "with_event_time",
    "with_lateness",
    "with_processing_time",
    "write_appends",
    "write_snapshots",
    "write_updates",
]
