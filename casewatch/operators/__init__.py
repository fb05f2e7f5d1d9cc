"""DataFrame -> DataFrame operators: cleaning, reports and message encoding."""

from casewatch.operators.cleaning import (
    clean_case_messages,
    clean_cases,
    complete_case,
    drop_incomplete,
    keep_complete_raw_cases,
    normalize_categories,
    parse_case_dates,
    prepare_cases,
    rename_case_columns,
    with_age_in_years,
    with_report_month,
)
from casewatch.operators.messages import decode_cases, encode_cases, payload_text, topic_records
from casewatch.operators.outbreaks import (
    active_cases_by_day,
    delay_adjusted_curve,
    recovery_curve,
    reproduction_number,
    unusual_case_days,
)
from casewatch.operators.places import match_place_names, usual_forms
from casewatch.operators.reports import (
    case_reports,
    cases_by_contagion,
    cases_by_dept,
    cases_by_location,
    cases_by_month,
    cases_by_severity,
    cases_by_sex,
    cases_by_status,
    cleaning_audit,
    count_by,
    mean_age,
    order_by_count,
    order_by_month,
    preview,
    report_from_suite,
    top_groups,
    total_cases,
)

__all__ = [
    "active_cases_by_day",
    "case_reports",
    "cases_by_contagion",
    "cases_by_dept",
    "cases_by_location",
    "cases_by_month",
    "cases_by_severity",
    "cases_by_sex",
    "cases_by_status",
    "clean_case_messages",
    "clean_cases",
    "cleaning_audit",
    "complete_case",
    "count_by",
    "decode_cases",
    "delay_adjusted_curve",
    "drop_incomplete",
    "encode_cases",
    "keep_complete_raw_cases",
    "match_place_names",
    "mean_age",
    "normalize_categories",
    "order_by_count",
    "order_by_month",
    "parse_case_dates",
    "payload_text",
    "prepare_cases",
    "preview",
    "recovery_curve",
    "rename_case_columns",
    "report_from_suite",
    "reproduction_number",
    "top_groups",
    "topic_records",
    "total_cases",
    "unusual_case_days",
    "usual_forms",
    "with_age_in_years",
    "with_report_month",
]
