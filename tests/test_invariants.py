"""Laws the reports obey over the real tables."""

import pytest
from pyspark.sql import functions as F

from casewatch.functions import parse_event_time
from casewatch.operators import decode_cases
from casewatch.plans import queries


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_sum_to_the_clean_total(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    audit = queries.cleaning_audit(spark, tables).first()
    assert audit.rows_in == audit.rows_dropped + audit.rows_out
    assert audit.rows_in == queries.total_cases(spark, tables).first().total
    for report in ("cases_by_sex", "cases_by_status", "cases_by_contagion", "cases_by_severity",
                   "cases_by_location", "cases_by_month"):
        total = getattr(queries, report)(spark, tables).agg(F.sum("count")).first()[0]
        assert total == audit.rows_out, report
    suite = {(r.report, r.group_1, r.group_2): r.value for r in queries.case_reports(spark, tables).collect()}
    assert suite[("total", None, None)] == audit.rows_out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_windows_hold_each_timed_record_five_times(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    decoded = decode_cases(queries.topic_records(spark, tables))
    timed = decoded.filter(parse_event_time("fecha_reporte_web").isNotNull()).count()
    sliding = queries.sliding_severity_counts(spark, tables).agg(F.sum("count")).first()[0]
    tumbling = queries.tumbling_severity_counts(spark, tables).agg(F.sum("count")).first()[0]
    assert sliding == 5 * timed
    assert tumbling == timed
    running = queries.running_dept_counts(spark, tables).agg(F.sum("count")).first()[0]
    assert running == decoded.count()
