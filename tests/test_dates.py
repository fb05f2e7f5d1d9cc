import datetime as dt

from pyspark.sql import functions as F

from casewatch.functions import parse_case_date, parse_event_time

DATES = [
    ("2021-03-04T05:06:07.089", dt.date(2021, 3, 4)),
    ("2021-03-04T05:06:07.089Z", dt.date(2021, 3, 4)),
    ("2021-3-4T5:6:7.0", dt.date(2021, 3, 4)),
    ("2021-03-04T05:06:07", None),
    ("2021-03-04 05:06:07", None),
    ("2021-03-04", None),
    ("2021-02-30T00:00:00.000", None),
    ("4/3/2021 0:00:00", None),
    ("", None),
    (None, None),
    (" 2021-03-04T05:06:07.089", None),
    ("2021-03-04T24:00:00.000", None),
    ("2021-03-04T23:60:00.000", None),
    ("2021-03-04T23:59:60.000", None),
    ("2024-02-29T23:59:59.999", dt.date(2024, 2, 29)),
    ("2023-02-29T00:00:00.000", None),
    ("2021-03-04T05:06:07.", None),
    ("2021-003-04T05:06:07.1", None),
    ("SIN DATO", None),
    ("-", None),
]


def test_parse_case_date(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(DATES)], "i int, s string")
    got = {r.i: r.d for r in df.select("i", parse_case_date("s").alias("d")).collect()}
    assert got == {i: d for i, (_, d) in enumerate(DATES)}


def test_parse_case_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        df = spark.createDataFrame([("2021-03-04T23:30:00.000",)], "s string")
        assert df.select(parse_case_date("s")).first()[0] == dt.date(2021, 3, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_event_time_is_utc_and_strict(spark):
    rows = [("2024-02-05T08:15:30.250",), ("2024-2-5T08:15:30.250",), ("2024-02-05T08:15:30",), (None,), ("junk",),
            ("2024-02-05T08:15:30.2501",), ("2024-02-30T08:15:30.250",), ("2024-02-05T08:15:30.250Z",)]
    df = spark.createDataFrame(rows, "s string")
    expected = int(dt.datetime(2024, 2, 5, 8, 15, 30, 250000, tzinfo=dt.timezone.utc).timestamp() * 1000)
    for policy in ("CORRECTED", "LEGACY"):
        before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
        spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
        try:
            got = df.select(F.unix_millis(parse_event_time("s")).alias("ms")).collect()
        finally:
            spark.conf.set("spark.sql.legacy.timeParserPolicy", before)
        assert [r.ms for r in got] == [expected] + [None] * 7, policy


def test_parse_case_date_does_not_depend_on_parser_settings(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(DATES)], "i int, s string")
    expected = {i: d for i, (_, d) in enumerate(DATES)}
    for key, value in [("spark.sql.legacy.timeParserPolicy", "LEGACY"), ("spark.sql.ansi.enabled", "false")]:
        before = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            got = {r.i: r.d for r in df.select("i", parse_case_date("s").alias("d")).collect()}
        finally:
            spark.conf.set(key, before)
        assert got == expected, key
