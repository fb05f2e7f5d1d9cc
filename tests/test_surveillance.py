"""The joined case history, the relay of clean messages, and reports on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from comparison import multiset
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from casewatch import schemas
from casewatch.operators import surveillance
from casewatch.operators.cleaning import clean_cases
from casewatch.plans import queries, streams

DAY = dt.date


def clean_table(spark, rows):
    """Clean cases from dicts; columns that a row leaves out are null."""
    clean = clean_cases(spark.createDataFrame([], schemas.RAW_CASE_SCHEMA)).schema
    schema = StructType([StructField(f.name, f.dataType) for f in clean])
    return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows], schema)


def test_messages_take_the_most_used_codes(spark):
    place = {"departamento": "A", "municipio": "M"}
    codes = [("05", "05001"), ("5", "05001"), ("5", "05001"), ("05", "05001"), (None, "1"), (None, "1"), (None, "1")]
    clean = clean_table(spark, [{**place, "departamento_cod": a, "ciudad_municipio": b} for a, b in codes])
    sent = clean_table(spark, [{**place, "id_de_caso": "x"}, {"departamento": "a", "municipio": "M", "id_de_caso": "y"}])
    sent = sent.drop("departamento_cod", "ciudad_municipio", "pais_viajo_1_cod", "pais_viajo_1_nom")
    history = surveillance.full_case_history(clean, sent)
    assert history.columns == clean.columns and history.count() == 9
    found = {r.id_de_caso: (r.departamento_cod, r.ciudad_municipio) for r in history.filter("id_de_caso IS NOT NULL").collect()}
    assert found == {"x": ("05", "05001"), "y": (None, None)}


def test_curve_fills_days_without_cases(spark):
    days = [DAY(2021, 2, 27), DAY(2021, 3, 1), DAY(2021, 3, 1)]
    curve = surveillance.daily_case_curve(clean_table(spark, [{"fecha_reporte": d} for d in days])).collect()
    assert [tuple(r) for r in curve] == [(days[0], 1, 1.0, 1), (DAY(2021, 2, 28), 0, 0.5, 1), (days[1], 2, 1.0, 3)]
    assert surveillance.daily_case_curve(clean_table(spark, [])).count() == 0


def test_reports_of_empty_tables(spark):
    raw, clean = spark.createDataFrame([], schemas.RAW_CASE_SCHEMA), clean_table(spark, [])
    assert [tuple(r)[1:] for r in surveillance.case_quality_report(raw).collect()] == [(0, 0)] * 23
    for report in (surveillance.fatality_by_age_sex, surveillance.onset_to_report_delay):
        assert report(clean).count() == 0
    assert surveillance.repeated_case_ids(raw).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago"])
def test_relayed_cases_equal_the_clean_ones(spark, tables_root, zone):
    tables = f"{tables_root}/odd"
    expected = queries.clean_case_messages(spark, tables)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        relayed = streams.relayed_messages(queries.topic_records(spark, tables))
        kept = relayed.filter(F.col("topic") == schemas.CLEAN_TOPIC).select(F.col("value").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    parsed = []
    for (text,) in kept:
        case = json.loads(text)
        assert list(case) == expected.columns
        for name in schemas.CASE_DATE_COLUMNS:
            if case[name] is not None:
                day, time = case[name].split("T")
                assert time == "00:00:00.000"
                case[name] = DAY.fromisoformat(day)
        parsed.append(tuple(case.values()))
    assert multiset(parsed) == multiset(map(tuple, expected.collect()))


def test_relay_publishes_every_record_once(spark, tables_root):
    tables = f"{tables_root}/odd"
    published = queries.relay_clean_messages(spark, tables)
    records = queries.topic_records(spark, tables)
    assert published.count() == records.count()
    rejected = published.filter("rejected").select("value")
    assert rejected.count() > 0 and rejected.exceptAll(records.select("value")).count() == 0


def test_processing_time_windows_hold_each_record_five_times(spark, tables_root):
    tables = f"{tables_root}/odd"
    windows = queries.processing_time_severity_windows(spark, tables).groupBy("estado").agg((F.sum("count") / 5).cast("long").alias("n"))
    expected = queries.decode_cases(spark, tables).groupBy("estado").agg(F.count("*").alias("n"))
    assert multiset(map(tuple, windows.collect())) == multiset(map(tuple, expected.collect()))
