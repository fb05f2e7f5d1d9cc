import os

import pytest
from rows import case, raw_cases

from casewatch import schemas
from casewatch.operators import cases_by_dept, clean_cases
from casewatch.sources import read_cases_csv, read_report_csv, write_cases_parquet, write_report_csv

HEADER = ",".join(f.name for f in schemas.RAW_CASE_SCHEMA.fields)


def line(*fields):
    return ",".join(fields + ("",) * (23 - len(fields)))


def write_file(folder, name, lines, ending="\n", bom=False):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        if bom:
            fh.write("﻿")
        fh.write("".join(x + ending for x in lines))


def test_fields_bind_by_position(spark, scratch):
    folder = os.path.join(scratch, "extract")
    write_file(folder, "a.csv", [
        "ignored,header,names",
        line("2021-03-04T00:00:00.000", "1", "", "05", '"SAN ""X"", NORTE"', "05001", "M1", "30", "1"),
        "",
        line("d", "2", "", "", "", "", "", "treinta", "34.5"),
        "d,3,short",
        ",".join(["d", "4"] + ["x"] * 24),
        line("d", "5", "", "", '""', "", "", "4O"),
        line("d", "6", "", "", "  padded  "),
        HEADER,
    ], bom=True)
    write_file(folder, "b.csv", [HEADER, line("e", "7", "", "", "CR")], ending="\r\n")
    rows = {r.id_de_caso: r for r in read_cases_csv(spark, folder).collect()}
    assert sorted(rows) == ["1", "2", "3", "4", "5", "6", "7", "id_de_caso"]
    assert rows["1"].departamento_nom == 'SAN "X", NORTE' and rows["1"].edad == 30 and rows["1"].unidad_medida == 1
    assert rows["1"].fecha_de_notificaci_n is None
    assert rows["2"].edad is None and rows["2"].unidad_medida is None
    assert rows["3"].fecha_de_notificaci_n == "short" and rows["3"].nom_grupo_ is None
    assert rows["4"].nom_grupo_ == "x" and rows["4"].per_etn_ is None
    assert rows["5"].departamento_nom is None and rows["5"].edad is None
    assert rows["6"].departamento_nom == "  padded  "
    assert rows["7"].departamento_nom == "CR"
    assert rows["id_de_caso"].fecha_reporte_web == "fecha_reporte_web" and rows["id_de_caso"].edad is None


def test_quoted_line_break_splits_the_record(spark, scratch):
    folder = os.path.join(scratch, "broken")
    write_file(folder, "a.csv", [HEADER, line("d", "1", "", "", '"two'), 'lines",x', line("d", "2")])
    rows = read_cases_csv(spark, folder).collect()
    assert len(rows) == 3
    assert {"1", "2"} <= {r.id_de_caso for r in rows}


def test_missing_input_fails(spark, scratch):
    with pytest.raises(Exception):
        read_cases_csv(spark, os.path.join(scratch, "nowhere")).collect()


def test_report_csv_round_trip_and_replace(spark, scratch):
    rows = [case(id_de_caso=str(i), departamento_nom=n) for i, n in enumerate(["A ", "A ", "A", " B", "C"])]
    report = cases_by_dept(clean_cases(raw_cases(spark, rows)))
    path = os.path.join(scratch, "cases_by_dept.csv")
    write_report_csv(report, path)
    write_report_csv(report, path)
    back = read_report_csv(spark, path, "departamento string, count bigint").collect()
    assert sorted((r.departamento, r["count"]) for r in back) == [("A", 1), ("A", 2), ("B", 1), ("C", 1)]
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "departamento,count"


def test_report_csv_quotes_like_the_extract(spark, scratch):
    import csv

    names = ['SAN "X", NORTE', "PLAIN", "a,b"]
    rows = [case(id_de_caso=str(i), departamento_nom=n) for i, n in enumerate(names)]
    path = os.path.join(scratch, "quoted.csv")
    write_report_csv(cases_by_dept(clean_cases(raw_cases(spark, rows))), path)
    part = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]
    with open(part, newline="", encoding="utf-8") as fh:
        parsed = list(csv.DictReader(fh))
    assert sorted(r["departamento"] for r in parsed) == sorted(names)
    back = read_report_csv(spark, path, "departamento string, count bigint").collect()
    assert sorted(r.departamento for r in back) == sorted(names)


def test_parquet_round_trip_and_replace(spark, scratch):
    clean = clean_cases(raw_cases(spark, [case(id_de_caso="1", departamento_nom=" spaced "), case(id_de_caso="2")]))
    path = os.path.join(scratch, "clean.parquet")
    write_cases_parquet(clean, path)
    write_cases_parquet(clean.limit(1).union(clean), path)
    back = spark.read.parquet(path)
    assert back.dtypes == clean.dtypes
    assert back.count() == 3
    assert " spaced " in {r.departamento for r in back.collect()}


def test_failed_parquet_write_raises(spark, scratch):
    blocker = os.path.join(scratch, "file")
    with open(blocker, "w") as fh:
        fh.write("x")
    clean = clean_cases(raw_cases(spark, [case()]))
    with pytest.raises(Exception):
        write_cases_parquet(clean, os.path.join(blocker, "inside.parquet"))
