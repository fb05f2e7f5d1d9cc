"""Physical plans: everything stays in the JVM, and counts pre-aggregate before shuffles."""

import os

import pytest

from casewatch.operators import decode_cases
from casewatch.plans import queries
from casewatch.sources import read_topic_archive
from casewatch.streaming import running_dept_counts, write_snapshots

BATCH_QUERIES = [
    "rename_case_columns", "parse_case_dates", "normalize_sex_query", "normalize_severity_query",
    "normalize_outcome_query", "normalize_contagion_query", "normalize_location_query", "with_age_in_years",
    "drop_incomplete", "with_report_month", "clean_cases", "preview_clean_cases", "total_cases", "cleaning_audit",
    "cases_by_dept", "cases_by_sex", "cases_by_status", "cases_by_contagion", "cases_by_severity",
    "cases_by_location", "cases_by_month", "mean_age", "case_reports", "payload_text", "decode_cases",
    "encode_cases", "clean_case_messages", "message_case_reports",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plans(spark, tables_root, name):
    plan = plan_text(getattr(queries, name)(spark, f"{tables_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_counts_pre_aggregate_before_the_shuffle(spark, tables_root):
    plan = plan_text(queries.cases_by_dept(spark, f"{tables_root}/sf0.001"))
    assert plan.index("partial_count") > plan.index("Exchange")  # the partial step sits below the shuffle


def test_streaming_counts_pre_aggregate_before_the_state_shuffle(spark, tables_root, scratch):
    tables = f"{tables_root}/sf0.001"
    stream = read_topic_archive(spark, tables, file_glob="case_messages.parquet")
    query = write_snapshots(running_dept_counts(decode_cases(stream)), os.path.join(scratch, "ckpt"),
                            sink="table", path=os.path.join(scratch, "snap"), available_now=True)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange")
