"""Alerts as soon as a department's messages of a day clearly exceed its usual number.

Each department has a small state of its own: when its watch began, and its numbers of the
latest eight days.  A timer drops the state of a department that has gone silent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from casewatch import schemas
from casewatch.functions.payloads import parse_case_json

USUAL_DAYS = 7  # days that the usual number is the mean of; as many silent days end a watch
LEAST_ALERT = 5  # messages of a day without which there is no alert
SPREADS = 3  # how many square roots of the usual number a day must exceed it by

_DAY = 86_400_000_000  # microseconds
_FIELDS = T.StructType([f for f in schemas.MESSAGE_SCHEMA.fields if f.name == "departamento_nom"])
_ALERTS = "departamento_nom string, dia date, alert_time timestamp, usual double"
# days count from 1970; ``numbers`` holds those of ``day`` and the days before it, latest first
_WATCH = "began long, day long, alerted boolean, numbers array<long>"


def _watch(state: tuple | None, times: np.ndarray, repeats: np.ndarray) -> tuple[tuple, list[tuple[int, int, float]]]:
    """Take in records by ascending distinct time; return the new state and (day, time, usual) alerts."""
    began, day, alerted, numbers = state or (None, None, False, [])
    numbers, alerts = list(numbers), []
    days = times // _DAY
    starts = np.flatnonzero(np.diff(days, prepend=days[0] - 1))
    for start, end in zip(starts, np.append(starts[1:], len(days))):
        today = int(days[start])
        if day is not None and today < day:  # out of order: counts for its day, raises nothing
            if day - today <= USUAL_DAYS:
                numbers[day - today] += int(repeats[start:end].sum())
            continue
        if day is None or today - day > USUAL_DAYS:
            began, numbers, alerted = today, [0] * (USUAL_DAYS + 1), False
        elif today > day:
            numbers, alerted = ([0] * (today - day) + numbers)[: USUAL_DAYS + 1], False
        day = today
        so_far = numbers[0] + np.cumsum(repeats[start:end])
        numbers[0] = int(so_far[-1])
        usual = sum(numbers[1:]) / USUAL_DAYS
        needed = max(LEAST_ALERT, math.floor(usual + SPREADS * math.sqrt(usual)) + 1)
        if not alerted and today - began >= USUAL_DAYS and numbers[0] >= needed:
            alerts.append((today, int(times[start + np.searchsorted(so_far, needed)]), usual))
            alerted = True
    return (began, day, alerted, numbers), alerts


def _judge(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.hasTimedOut:
        state.remove()
        return
    times, repeats = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for chunk in chunks:  # records of equal time merge, so a busy department stays small
        both = np.concatenate((times, chunk["micros"].to_numpy(np.int64)))
        weights = np.concatenate((repeats, np.ones(len(chunk), np.int64)))
        times, places = np.unique(both, return_inverse=True)
        repeats = np.zeros(len(times), np.int64)
        np.add.at(repeats, places, weights)
    if not len(times):
        return
    watch, alerts = _watch(state.get if state.exists else None, times, repeats)
    state.update(watch)
    forgotten = (watch[1] + USUAL_DAYS + 1) * _DAY // 1000
    state.setTimeoutTimestamp(max(forgotten, state.getCurrentWatermarkMs() + 1))
    if alerts:
        day, time, usual = zip(*alerts)
        yield pd.DataFrame({
            "departamento_nom": pd.Series([key[0]] * len(alerts), dtype=object),
            "dia": pd.to_datetime(pd.Series(day), unit="D").dt.date,
            "alert_time": pd.to_datetime(pd.Series(time), unit="us", utc=True),
            "usual": usual,
        })


def department_alerts(records: DataFrame, delay: str = "1 day") -> DataFrame:
    """A stream of topic records -> departamento_nom, dia, alert_time, usual.

    Days are UTC days of the record's timestamp, and redelivered records count.  A department
    is watched from its first record on; from the seventh day after that, the first record
    that brings its day to at least five messages, and above the mean of the last seven days
    by more than three of that mean's square roots, raises the day's only alert.  Seven whole
    days without a record end the watch.

    Records are expected in timestamp order; the alerts then do not depend on how they fall
    into micro-batches.  Those more than ``delay`` behind the latest are left out.
    """
    case = parse_case_json(F.col("value").cast("string"), _FIELDS)
    sent = records.select("timestamp", F.unix_micros("timestamp").alias("micros"), case.alias("case"))
    sent = sent.select("timestamp", "micros", F.col("case.departamento_nom").alias("departamento_nom"))
    watched = sent.withWatermark("timestamp", delay).groupBy("departamento_nom")
    return watched.applyInPandasWithState(_judge, _ALERTS, _WATCH, "append", GroupStateTimeout.EventTimeTimeout)
