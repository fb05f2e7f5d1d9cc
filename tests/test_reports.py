from rows import case, raw_cases

from casewatch.operators import (
    case_reports,
    cases_by_contagion,
    cases_by_dept,
    cases_by_month,
    cases_by_sex,
    cases_by_status,
    clean_cases,
    mean_age,
    total_cases,
)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_departments_tie_break_and_cut(spark):
    names = [f"D{i:02d}" for i in range(16)]
    rows = [case(departamento_nom=n, id_de_caso=f"{n}-{k}") for n in names for k in range(3)]
    rows += [case(departamento_nom="Z-big", id_de_caso=f"z{k}") for k in range(5)]
    top = cases_by_dept(clean_cases(raw_cases(spark, rows))).collect()
    assert [r.departamento for r in top] == ["Z-big"] + names[:14]
    assert [r["count"] for r in top] == [5] + [3] * 14


def test_top_departments_is_a_top_k(spark):
    df = cases_by_dept(clean_cases(raw_cases(spark, [case()])))
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan and "Python" not in plan


def test_counts_are_sorted_and_sum_to_total(spark):
    rows = [case(id_de_caso=str(i), sexo=s, recuperado=r, fuente_tipo_contagio=c)
            for i, (s, r, c) in enumerate([("F", "Activo", "Relacionado"), ("f", "activo", "Importado"),
                                           ("M", "N/A", "Importado"), (None, None, None), ("X", "fallecido", "En estudio")])]
    clean = clean_cases(raw_cases(spark, rows))
    total = total_cases(clean).first().total
    for report, key in [(cases_by_sex, "sexo"), (cases_by_status, "recuperado"), (cases_by_contagion, "tipo_contagio")]:
        got = [(r[key], r["count"]) for r in report(clean).collect()]
        assert sum(c for _, c in got) == total
        assert got == sorted(got, key=lambda kv: (-kv[1], kv[0]))
    assert [(r.sexo, r["count"]) for r in cases_by_sex(clean).collect()] == [("Desconocido", 2), ("F", 2), ("M", 1)]


def test_months_in_time_order(spark):
    dates = ["2021-11-02T00:00:00.000", "2020-03-09T00:00:00.000", "2021-02-01T00:00:00.000", "2021-11-30T00:00:00.000"]
    clean = clean_cases(raw_cases(spark, [case(fecha_reporte_web=d, id_de_caso=d) for d in dates]))
    got = [(r.anio, r.mes, r["count"]) for r in cases_by_month(clean).collect()]
    assert got == [(2020, 3, 1), (2021, 2, 1), (2021, 11, 2)]
    assert dict(cases_by_month(clean).dtypes) == {"anio": "int", "mes": "int", "count": "bigint"}


def test_mean_age_and_empty(spark):
    clean = clean_cases(raw_cases(spark, [case(edad=30), case(edad=6, unidad_medida=2)]))
    assert mean_age(clean).first().mean_age == (30 + 0.5) / 2
    empty = clean_cases(raw_cases(spark, []))
    assert mean_age(empty).first().mean_age is None
    assert total_cases(empty).first().total == 0


def test_report_suite_matches_single_reports(spark):
    rows = [case(id_de_caso=str(i), departamento_nom=f"D{i % 17}", sexo="MF"[i % 2], edad=i,
                 fecha_reporte_web=f"2021-{i % 12 + 1:02d}-01T00:00:00.000") for i in range(200)]
    clean = clean_cases(raw_cases(spark, rows))
    suite = {(r.report, r.group_1, r.group_2): r.value for r in case_reports(clean).collect()}
    assert suite[("total", None, None)] == 200
    assert abs(suite[("mean_age", None, None)] - sum(range(200)) / 200) < 1e-9
    depts = {(r.departamento, r["count"]) for r in cases_by_dept(clean).collect()}
    assert {(k[1], v) for k, v in suite.items() if k[0] == "cases_by_dept"} == depts
    months = {(str(r.anio), str(r.mes), r["count"]) for r in cases_by_month(clean).collect()}
    assert {(k[1], k[2], v) for k, v in suite.items() if k[0] == "cases_by_month"} == months
    assert sum(v for k, v in suite.items() if k[0] == "cases_by_sex") == 200


def test_report_suite_of_empty_table(spark):
    suite = case_reports(clean_cases(raw_cases(spark, []))).collect()
    assert sorted((r.report, r.value) for r in suite) == [("mean_age", None), ("total", 0.0)]


def test_mean_age_is_exact_and_independent_of_partitioning(spark):
    from fractions import Fraction

    ages = [(i % 97, [1, 2, 3, 0, 9, None][i % 6]) for i in range(3000)]
    rows = [case(id_de_caso=str(i), edad=a, unidad_medida=u) for i, (a, u) in enumerate(ages)]
    clean = clean_cases(raw_cases(spark, rows))
    exact = sum(Fraction(a, {2: 12, 3: 365}.get(u, 1)) for a, u in ages) / len(ages)
    means = {mean_age(clean.repartition(n)).first().mean_age for n in (1, 3, 7, 16)}
    means.add(mean_age(clean.coalesce(1)).first().mean_age)
    assert means == {float(exact)}
    suite = {r.report: r.value for r in case_reports(clean.repartition(5)).collect()}
    assert suite["mean_age"] == float(exact)


def test_report_suite_cut_with_many_departments(spark):
    names = [f"N{i:04d}" for i in range(500)]
    rows = [case(id_de_caso=f"{n}-{k}", departamento_nom=n) for i, n in enumerate(names) for k in range(1 + i % 7)]
    clean = clean_cases(raw_cases(spark, rows))
    suite = [(r.group_1, r.value) for r in case_reports(clean).collect() if r.report == "cases_by_dept"]
    expected = [(r.departamento, float(r["count"])) for r in cases_by_dept(clean).collect()]
    assert sorted(suite) == sorted(expected) and len(suite) == 15
