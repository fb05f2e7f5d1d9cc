"""Department alerts against a record-by-record version, for several micro-batches and a restart."""

import datetime as dt
import json
import math
import random
from collections import Counter

import pytest
from test_late_and_sessions import write_records

from casewatch.sources import read_topic_archive
from casewatch.streaming import await_drained, write_appends
from casewatch.streaming.alerts import department_alerts

START = dt.datetime(2024, 2, 5)


def made_up_arrivals():
    """Times and departments invented for the test: quiet weeks, sudden days and silences."""
    rng = random.Random(5)
    found = []
    for day in range(45):
        for place, number in (("A", 3), ("B", 0 if 12 <= day < 20 else 2), (None, 1), ("C", 0 if 12 <= day < 19 else 4)):
            number = number * 6 if rng.random() < 0.2 else number
            found += [(START + dt.timedelta(days=day, seconds=rng.randrange(0, 86_400, 900)), place) for _ in range(number)]
    return sorted(found, key=lambda row: row[0])


def expected_alerts(rows):
    numbers, began, last, alerts = Counter(), {}, {}, {}
    for time, place in rows:
        day = time.date()
        if place not in last or (day - last[place]).days > 7:
            began[place] = day
        last[place] = day
        numbers[place, day] += 1
        usual = sum(numbers[place, day - dt.timedelta(days=n)] for n in range(1, 8)) / 7
        if (day - began[place]).days >= 7 and numbers[place, day] >= 5 and numbers[place, day] > usual + 3 * math.sqrt(usual):
            alerts.setdefault((place, day), (time, usual))
    return alerts


@pytest.mark.parametrize("limits", [[], [30, 31, 100, 150, 300]])
def test_alerts_for_any_micro_batches(spark, scratch, limits):
    rows = made_up_arrivals()
    records = [(time, json.dumps({"departamento_nom": place})) for time, place in rows]
    write_records(spark, records, f"{scratch}/in", limits)
    for _ in range(2):  # the second start finds nothing new and repeats nothing
        stream = read_topic_archive(spark, f"{scratch}/in", max_files_per_trigger=1)
        await_drained(write_appends(department_alerts(stream), f"{scratch}/checkpoint", f"{scratch}/out", available_now=True))
    found = spark.read.parquet(f"{scratch}/out").collect()
    expected = expected_alerts(rows)
    assert len(found) == len(expected) > 8
    assert {(r.departamento_nom, r.dia): (r.alert_time, r.usual) for r in found} == expected


def test_a_restart_goes_on_and_silent_departments_are_forgotten(spark, scratch):
    rows = made_up_arrivals()
    rows = [row for row in rows if row[1] != "A" or row[0] < START + dt.timedelta(days=20)]
    records = [(time, json.dumps({"departamento_nom": place})) for time, place in rows]
    kept = []
    for part, (first, last) in enumerate([(0, 120), (120, 260), (260, len(rows))]):
        write_records(spark, records[first:last], f"{scratch}/in/{part}", [], first)
        stream = read_topic_archive(spark, f"{scratch}/in/*")
        query = write_appends(department_alerts(stream), f"{scratch}/checkpoint", f"{scratch}/out", available_now=True)
        await_drained(query)
        kept.append(query.lastProgress["stateOperators"][0]["numRowsTotal"])
    found = spark.read.parquet(f"{scratch}/out").collect()
    assert {(r.departamento_nom, r.dia): (r.alert_time, r.usual) for r in found} == expected_alerts(rows)
    assert kept[-1] == 3  # A has been silent for over a week
