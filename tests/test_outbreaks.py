"""Outbreak reports on small made-up tables: open, reversed and empty intervals, and no rows."""

from __future__ import annotations

import datetime as dt

import pytest
from test_surveillance import clean_table

from casewatch.operators import outbreaks

DAY = lambda n: dt.date(2021, 3, 1) + dt.timedelta(days=n)


def case(start=None, report=0, died=None, recovered=None, outcome="Recuperado", department="A", age=30.0):
    dates = {"fecha_inicio_sintomas": start, "fecha_reporte": report, "fecha_muerte": died, "fecha_recuperado": recovered}
    return {"departamento": department, "recuperado": outcome, "edad_anios": age} | {k: None if v is None else DAY(v) for k, v in dates.items()}


def test_active_cases(spark):
    rows = [
        case(0, 2, recovered=3),
        case(1, 2, died=2, recovered=4),
        case(None, 2, recovered=2),  # ended on its first day
        case(3, 4, recovered=-500),  # a placeholder before the start, and no other end
        case(3, 5, outcome="Activo"),
        case(5, 5, recovered=40, department="B"),
    ]
    found = {(r.departamento, r.dia): r.active for r in outbreaks.active_cases_by_day(clean_table(spark, rows)).collect()}
    assert found == {("A", DAY(0)): 1, ("A", DAY(1)): 2, ("A", DAY(2)): 1, ("A", DAY(3)): 1, ("A", DAY(4)): 1, ("A", DAY(5)): 1, ("B", DAY(5)): 1}


def test_recovery_curve(spark):
    rows = [case(0, 0, recovered=2), case(0, 0, died=2, recovered=2), case(0, 1, outcome="Activo"), case(0, 10, recovered=4), case(9, 10, outcome="N/A")]
    found = [tuple(r) for r in outbreaks.recovery_curve(clean_table(spark, rows)).orderBy("dias").collect()]
    assert found == [("30-39", 2, 4, 1, 1, 0.5, 0.25), ("30-39", 4, 2, 1, 0, 0.25, 0.25)]


def test_a_sudden_and_a_lasting_rise_are_unusual(spark):
    level = [case(report=day) for day in range(60) for _ in range(4)]
    sudden = [case(report=40, department="A")] * 20
    lasting = [{**row, "departamento": "B"} for row in level] + [case(report=day, department="B") for day in range(30, 40) for _ in range(2)]
    found = outbreaks.unusual_case_days(clean_table(spark, level + sudden + lasting)).collect()
    days = {name: sorted((r.fecha_reporte - DAY(0)).days for r in found if r.departamento == name) for name in "AB"}
    assert days["A"] == [40] and days["B"] and set(days["B"]) <= set(range(32, 40))


def test_estimates_correct_for_reports_to_come(spark):
    # ten cases a day, half of them reported at once and half two days later
    rows = [case(day, day + delay) for day in range(25) for delay in (0, 2) for _ in range(5)]
    found = outbreaks.delay_adjusted_curve(clean_table(spark, rows)).filter("as_of = '2021-03-27' and fecha_inicio_sintomas >= '2021-03-20'")
    assert {(r.reported, r.expected, r.final_count) for r in found.filter("fecha_inicio_sintomas <= '2021-03-25'").collect()} == {(10, 10.0, 10)}
    partial = [case(day, day + delay) for day in range(31) for delay in (0, 2) for _ in range(5)]
    found = outbreaks.delay_adjusted_curve(clean_table(spark, partial)).filter("as_of = '2021-03-31'").collect()
    latest = {(r.as_of - r.fecha_inicio_sintomas).days: r for r in found}
    assert (latest[0].reported, latest[0].expected, latest[0].final_count) == (5, 10.0, 10) and latest[2].expected == 10.0


def test_reproduction_of_a_steady_and_a_doubling_wave(spark):
    rows = [case(report=day) for day in range(30)] + [case(report=day, department="B") for day in range(30) for _ in range(round(2 ** (day / 4)))]
    found = {(r.departamento, r.fecha_reporte): r.reproduction for r in outbreaks.reproduction_number(clean_table(spark, rows)).collect()}
    assert found["A", DAY(29)] == pytest.approx(1) and 1.8 < found["B", DAY(29)] < 2.4
    assert max(day for _, day in found) == DAY(29)


def test_no_cases(spark):
    none = clean_table(spark, [])
    for report in ("active_cases_by_day", "delay_adjusted_curve", "recovery_curve", "unusual_case_days", "reproduction_number"):
        assert getattr(outbreaks, report)(none).count() == 0
