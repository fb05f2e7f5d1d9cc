"""Monthly trends, age bands, and dates under a zone whose midnight can be missing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from casewatch.functions.dates import parse_case_date, parse_event_time
from casewatch.operators.messages import decode_cases, encode_cases
from casewatch.operators.reports import age_band_counts, dept_month_trend
from casewatch.schemas import MESSAGE_SCHEMA


def test_dept_month_trend(spark):
    rows = [("BOGOTA", "2021-03-04"), ("BOGOTA", "2021-03-31"), ("Bogota", "2021-03-04"), ("BOGOTA", "2021-04-01")]
    clean = spark.createDataFrame(rows, "departamento string, day string").select("departamento", F.to_date("day").alias("fecha_reporte"))
    found = sorted(map(tuple, dept_month_trend(clean).collect()))
    assert found == [("BOGOTA", 2021, 3, 2), ("BOGOTA", 2021, 4, 1), ("Bogota", 2021, 3, 1)]


def test_age_bands_hold_fractions_and_every_higher_age(spark):
    ages = [0.0, 9.9, 10.0, 89.99, 90.0, 999.0, -1.0]
    found = dict(map(tuple, age_band_counts(spark.createDataFrame([(a,) for a in ages], "edad_anios double")).collect()))
    assert found == {"0-9": 2, "10-19": 1, "80-89": 1, "90+": 2, None: 1}


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY"])
def test_dates_need_no_midnight(spark, policy):
    settings = {"spark.sql.session.timeZone": "America/Santiago", "spark.sql.legacy.timeParserPolicy": policy}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        text = spark.createDataFrame([("2021-09-05T00:00:00.000",)], "t string")
        assert text.select(parse_case_date("t")).first()[0] == dt.date(2021, 9, 5)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@pytest.mark.parametrize("instant", [1_700_000_000_123, 1_630_801_800_000])  # the second is a UTC time that Santiago skips
@pytest.mark.parametrize("zone", ["UTC", "America/Santiago"])
def test_times_survive_encoding(spark, zone, instant):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        check_times(spark, instant)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def check_times(spark, instant):
    case = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in MESSAGE_SCHEMA.fields))
    time = F.timestamp_millis(F.lit(instant))
    case = case.withColumn("fecha_reporte_web", time).withColumn("fecha_muerte", F.lit(dt.date(2024, 2, 5)))
    sent = decode_cases(encode_cases(case))
    found = sent.select((parse_event_time("fecha_reporte_web") == time).alias("same"), "fecha_muerte").first()
    assert tuple(found) == (True, "2024-02-05T00:00:00.000")
