"""Column -> Column functions: categories, dates, ages and message payloads."""

from casewatch.functions.age import age_in_years
from casewatch.functions.categories import (
    map_category,
    normalize_contagion,
    normalize_location,
    normalize_outcome,
    normalize_severity,
    normalize_sex,
)
from casewatch.functions.dates import parse_case_date, parse_event_time
from casewatch.functions.payloads import case_payload, parse_case_json

__all__ = [
    "age_in_years",
    "case_payload",
    "map_category",
    "normalize_contagion",
    "normalize_location",
    "normalize_outcome",
    "normalize_severity",
    "normalize_sex",
    "parse_case_date",
    "parse_case_json",
    "parse_event_time",
]
