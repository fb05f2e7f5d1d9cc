"""Live reports equal the reports of history and messages together, also after restarts."""

import datetime as dt
import json

import pytest
from comparison import multiset
from rows import case, raw_cases
from test_late_and_sessions import write_records

from casewatch.operators import case_reports, clean_case_messages, clean_cases, decode_cases
from casewatch.plans.live_reports import live_reports, start_live_reports
from casewatch.sources import read_topic_archive
from casewatch.streaming import await_drained

COMMON = ["departamento", "sexo", "recuperado", "tipo_contagio", "fecha_reporte", "edad_anios"]


def made_up_message(n):
    """A case invented for the test; every seventh lacks its age and is dropped by the cleaning."""
    place = "NEW" if n % 2 else f"D{n % 5}"
    return {"fecha_reporte_web": f"2024-0{1 + n % 3}-05T08:15:30.250", "departamento_nom": place, "ciudad_municipio_nom": "M",
            "edad": None if n % 7 == 0 else n, "unidad_medida": 1 + n % 3, "sexo": "fm"[n % 2], "recuperado": "Activo"}


@pytest.mark.parametrize("restarts", [[40], [1, 15, 24]])
def test_reports_after_restarts(spark, scratch, restarts):
    history = clean_cases(raw_cases(spark, [case(departamento_nom=f"D{n % 18}", edad=n) for n in range(54)]))
    records = [(dt.datetime(2024, 2, 5, 0, n), json.dumps(made_up_message(n))) for n in range(40)]
    first = 0
    for part, number in enumerate(restarts):
        write_records(spark, records[first : first + number], f"{scratch}/in/{part}", [number // 2], first)
        first += number
        stream = read_topic_archive(spark, f"{scratch}/in/*", max_files_per_trigger=1)
        # only the first start reads the history
        cases = history if part == 0 else history.limit(0)
        await_drained(start_live_reports(cases, stream, f"{scratch}/checkpoint", f"{scratch}/out", available_now=True))
    sent = clean_case_messages(decode_cases(spark.read.parquet(f"{scratch}/in/*")))
    expected = case_reports(history.select(COMMON).unionByName(sent.select(COMMON))).collect()
    found = live_reports(spark, f"{scratch}/out").collect()
    assert multiset(found) == multiset(expected)
    assert ("cases_by_dept", "NEW") in {(r.report, r.group_1) for r in found}


def test_no_history(spark, scratch):
    write_records(spark, [(dt.datetime(2024, 2, 5), "not a case")], f"{scratch}/in", [])
    stream = read_topic_archive(spark, f"{scratch}/in")
    await_drained(start_live_reports(clean_cases(raw_cases(spark, [])), stream, f"{scratch}/checkpoint", f"{scratch}/out", available_now=True))
    assert {(r.report, r.value) for r in live_reports(spark, f"{scratch}/out").collect()} == {("total", 0.0), ("mean_age", None)}
