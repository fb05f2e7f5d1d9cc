"""Merging case extracts: the same table however many arrive at once, and after a repeated run."""

import csv
import os

import pytest
from rows import case

from casewatch import schemas
from casewatch.plans.extracts import current_cases, merge_extracts

NAMES = [f.name for f in schemas.RAW_CASE_SCHEMA.fields]


def write_extract(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(NAMES)
        writer.writerows([row.get(n) for n in NAMES] for row in rows)


# (id, age, municipality) of each row, made up for the test; a row without a municipality is dropped
EXTRACTS = {
    "corte_1.csv": [("1", 10, "M"), ("2", 20, "M"), ("2", 21, "M"), (None, 1, "M"), (None, 1, "M"), ("01", 5, "M")],
    "corte_2.csv": [("1", 11, "M"), ("2", 99, None), ("3", 30, "M"), (None, 1, "M")],
    "corte_3.csv": [("3", 31, "M"), ("3", 32, "M"), ("3", 99, None)],
}
CURRENT = [
    (None, 1.0, "corte_1.csv"), (None, 1.0, "corte_1.csv"), (None, 1.0, "corte_2.csv"),
    ("01", 5.0, "corte_1.csv"), ("1", 11.0, "corte_2.csv"), ("2", 21.0, "corte_1.csv"), ("3", 32.0, "corte_3.csv"),
]


@pytest.mark.parametrize("runs", [[3], [1, 2], [1, 1, 1], [2, 0, 1, 0]])
def test_merge(spark, scratch, runs):
    waiting = list(EXTRACTS.items())
    for number in runs:
        for name, rows in waiting[:number]:
            write_extract(f"{scratch}/in", name, [case(id_de_caso=i, edad=age, ciudad_municipio_nom=place) for i, age, place in rows])
        waiting = waiting[number:]
        merged = merge_extracts(spark, f"{scratch}/in", f"{scratch}/out")
    found = [(r.id_de_caso, r.edad_anios, r.extracto) for r in merged.collect()]
    assert sorted(found, key=lambda r: (r[0] or "", r[2])) == CURRENT
    assert current_cases(spark, f"{scratch}/out").columns[-2:] == ["edad_anios", "extracto"]


def test_a_later_row_replaces_the_whole_case(spark, scratch):
    write_extract(f"{scratch}/in", "a.csv", [case(sexo="F", nom_grupo_="x")])
    merge_extracts(spark, f"{scratch}/in", f"{scratch}/out")
    write_extract(f"{scratch}/in", "b.csv", [case(sexo="M")])
    rows = merge_extracts(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert [(r.sexo, r.grupo_etnico) for r in rows] == [("M", None)]


def test_rows_of_a_file_read_in_many_splits_keep_their_order(spark, scratch):
    write_extract(f"{scratch}/in", "a.csv", [case(id_de_caso=str(n % 50), edad=n // 50) for n in range(5_000)])
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = merge_extracts(spark, f"{scratch}/in", f"{scratch}/out").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert len(rows) == 50 and {r.edad_anios for r in rows} == {99.0}


def test_a_missing_folder_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        merge_extracts(spark, f"{scratch}/nothing", f"{scratch}/out")
