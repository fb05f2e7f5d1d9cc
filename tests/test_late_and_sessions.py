"""Late records and outbreak sessions against plain-Python versions, for several micro-batches."""

import datetime as dt
import json
import os
import random
import time
from collections import Counter, defaultdict

import pytest

from casewatch import schemas
from casewatch.operators import decode_cases
from casewatch.sources import read_topic_archive
from casewatch.streaming import await_drained, with_event_time, write_snapshots
from casewatch.streaming.counts import outbreak_sessions
from casewatch.streaming.late import late_messages, on_time_counts, start_late_messages

START = dt.datetime(2024, 2, 5)
MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)


def made_up_messages(steps):
    """Records invented for the test: (timestamp, event time or None, severity, place)."""
    rng = random.Random(3)
    found = []
    for i in range(120):
        arrival = START + dt.timedelta(seconds=20 * (i // 3))  # three records share each timestamp
        event = None if i % 17 == 0 else START + steps * rng.randrange(60) + dt.timedelta(milliseconds=rng.choice([0, 0, 1, 59_999]))
        found.append((arrival, event, rng.choice(["Leve", "Grave", None]), rng.choice(["A", "B", None])))
    return found


def write_records(spark, records, folder, limits, first_offset=0):
    """Records of (timestamp, payload): one file, and so one micro-batch, for each range of them."""
    os.makedirs(folder)
    rows = [(None, bytearray(value.encode()), schemas.CASE_TOPIC, 0, i, arrival, 0) for i, (arrival, value) in enumerate(records, first_offset)]
    for n, (start, end) in enumerate(zip([0, *limits], [*limits, len(rows)])):
        part = f"{folder}-{n}.parts"
        spark.createDataFrame(rows[start:end], schemas.TOPIC_RECORD_SCHEMA).coalesce(1).write.parquet(part)
        file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.rename(f"{part}/{file}", f"{folder}/{n}.parquet")
        os.utime(f"{folder}/{n}.parquet", (time.time() - 100 + n,) * 2)


def write_files(spark, rows, folder, limits):
    records = []
    for arrival, event, severity, place in rows:
        when = event and event.isoformat(timespec="milliseconds")
        records.append((arrival, json.dumps({"fecha_reporte_web": when, "estado": severity, "departamento_nom": "D", "ciudad_municipio_nom": place})))
    write_records(spark, records, folder, limits)
    return read_topic_archive(spark, folder, max_files_per_trigger=1)


def expected_late(rows):
    late, counts = {}, Counter()
    for i, (arrival, event, severity, _) in enumerate(rows):
        if event is None:
            continue
        earlier = [e for a, e, *_ in rows if a < arrival and e is not None]
        watermark = max(earlier) - 10 * MINUTE if earlier else None
        first_end = event.replace(second=0, microsecond=0) + MINUTE
        ends = [first_end + k * MINUTE for k in range(5)]
        closed = [end for end in ends if watermark is not None and end <= watermark]
        if closed:
            late[i] = (event, watermark, len(closed))
        counts.update((end - 5 * MINUTE, end, severity) for end in ends if end not in closed)
    return late, counts


@pytest.mark.parametrize("limits", [[], [40, 41, 100]])
def test_late_messages(spark, scratch, limits):
    rows = made_up_messages(MINUTE)
    stream = write_files(spark, rows, f"{scratch}/in", limits)
    await_drained(start_late_messages(stream, f"{scratch}/checkpoint", f"{scratch}/out", available_now=True))
    late, counts = expected_late(rows)
    found = late_messages(spark, f"{scratch}/out").collect()
    assert len(found) == len(late) > 10
    assert {r.offset: (r.event_time, r.watermark, r.missed_windows) for r in found} == late
    on_time = {(r.window_start, r.window_end, r.estado): r["count"] for r in on_time_counts(spark, f"{scratch}/out").collect()}
    assert on_time == counts
    assert sum(on_time.values()) + sum(r.missed_windows for r in found) == 5 * sum(r[1] is not None for r in rows)


@pytest.mark.parametrize("limits", [[], [40, 41, 100]])
def test_outbreak_sessions(spark, scratch, limits):
    rows = made_up_messages(DAY)
    events = with_event_time(decode_cases(write_files(spark, rows, f"{scratch}/in", limits)))
    await_drained(write_snapshots(outbreak_sessions(events), f"{scratch}/checkpoint", sink="table", path=f"{scratch}/out", available_now=True))
    by_place = defaultdict(list)
    for _, event, _, place in rows:
        if event is not None:
            by_place[place].append(event)
    runs = []
    for place, times in by_place.items():
        for event in sorted(times):
            if runs and runs[-1][0] == place and event - runs[-1][2] <= DAY:
                runs[-1][2:] = event, runs[-1][3] + 1
            else:
                runs.append([place, event, event, 1])
    found = spark.read.parquet(f"{scratch}/out").collect()
    assert Counter((r.ciudad_municipio_nom, r.first_case, r.last_case, r["count"]) for r in found) == Counter(map(tuple, runs))
