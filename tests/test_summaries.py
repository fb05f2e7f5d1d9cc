"""Ranges answered from stored day summaries keep within their stated errors."""

import datetime as dt
import random
from collections import defaultdict

from test_surveillance import clean_table

from casewatch.operators.summaries import day_summaries, period_summaries

FIRST = dt.date(2020, 11, 1)


def assert_close(row, cases):
    ids = len({i for i, _ in cases if i is not None})
    ages = sorted(age for _, age in cases)
    assert row.cases == len(cases)
    assert abs(row.distinct_ids - ids) <= max(1, 0.05 * ids)
    for age, share in ((row.median_age, 0.5), (row.p90_age, 0.9)):
        assert age in ages
        assert sum(a < age for a in ages) <= (share + 0.03) * len(ages)
        assert sum(a <= age for a in ages) >= (share - 0.03) * len(ages)


def test_months_years_and_own_ranges(spark, scratch):
    rng = random.Random(1)
    rows = []
    for _ in range(30_000):
        day = FIRST + dt.timedelta(days=int(90 * rng.random() ** 2))
        rows.append({"fecha_reporte": day, "id_de_caso": rng.choice([None, "", str(rng.randrange(20_000))]), "edad_anios": rng.randrange(400) / 4})
    day_summaries(clean_table(spark, rows)).write.parquet(f"{scratch}/days")
    stored = spark.read.parquet(f"{scratch}/days")
    by_period = defaultdict(list)
    for row in rows:
        day = row["fecha_reporte"]
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            by_period[period].append((row["id_de_caso"], row["edad_anios"]))
    found = {r.period: r for r in period_summaries(stored).collect()}
    assert found.keys() == by_period.keys()
    for period, cases in by_period.items():
        assert_close(found[period], cases)

    week = (FIRST + dt.timedelta(days=3), FIRST + dt.timedelta(days=9))
    own = {"week": week, "day": (week[1], week[1]), "before": (dt.date(2019, 1, 1), dt.date(2019, 2, 1))}
    found = {r.period: r for r in period_summaries(stored, own).collect()}
    assert found.keys() == {"week", "day"}
    for period, row in found.items():
        first, last = own[period]
        assert_close(row, [(r["id_de_caso"], r["edad_anios"]) for r in rows if first <= r["fecha_reporte"] <= last])


def test_no_cases_and_no_ids(spark):
    assert period_summaries(day_summaries(clean_table(spark, []))).count() == 0
    rows = [{"fecha_reporte": FIRST, "edad_anios": 3.0}]
    assert {(r.cases, r.distinct_ids, r.median_age) for r in period_summaries(day_summaries(clean_table(spark, rows))).collect()} == {(1, 0, 3.0)}
