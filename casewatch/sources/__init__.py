"""Sources and sinks: case CSV files, Parquet tables, CSV reports and the case topic."""

from casewatch.sources.case_files import (
    read_case_table,
    read_cases_csv,
    read_report_csv,
    write_cases_parquet,
    write_report_csv,
)
from casewatch.sources.topic import (
    case_messages,
    publish_case_stream,
    publish_cases,
    read_case_topic,
    read_published,
    read_topic_archive,
    topic_reader_options,
)

__all__ = [
    "case_messages",
    "publish_case_stream",
    "publish_cases",
    "read_case_table",
    "read_case_topic",
    "read_cases_csv",
    "read_published",
    "read_report_csv",
    "read_topic_archive",
    "topic_reader_options",
    "write_cases_parquet",
    "write_report_csv",
]
