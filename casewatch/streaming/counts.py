"""Streaming transformations over decoded case messages.

They are ordinary DataFrame functions, so each also runs on a static table; Structured
Streaming keeps their aggregation state between micro-batches in the state store of the
query's checkpoint.  Grouping keys are the raw message values (no cleaning): a
department name is counted exactly as sent and a payload that is not a case forms the
null group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewatch.functions.dates import parse_event_time
from casewatch.operators.reports import count_by, order_by_count

WINDOW_SIZE = "5 minutes"
WINDOW_SLIDE = "1 minute"
WATERMARK_DELAY = "10 minutes"
REDELIVERY_HORIZON = "7 days"
OUTBREAK_GAP = "24 hours"


def with_processing_time(stream: DataFrame, name: str = "processing_timestamp") -> DataFrame:
    """Stamp each row with the time its micro-batch runs (one value per micro-batch)."""
    return stream.withColumn(name, F.current_timestamp())


def with_event_time(stream: DataFrame, source: str = "fecha_reporte_web", name: str = "event_time") -> DataFrame:
    """Add the report time of each message as a UTC timestamp; null when malformed."""
    return stream.withColumn(name, parse_event_time(F.col(source)))


def running_dept_counts(stream: DataFrame, key: str = "departamento_nom") -> DataFrame:
    """Messages per raw department name since the stream started; nothing expires."""
    return count_by(stream, [key])


def dept_leaderboard(stream: DataFrame, key: str = "departamento_nom") -> DataFrame:
    """Running counts re-sorted by count descending, then name (null last); no limit.

    A sort on a streaming aggregate is only allowed with complete output, where each
    micro-batch re-emits the whole table.
    """
    return order_by_count(running_dept_counts(stream, key), [key])


def with_lateness(stream: DataFrame, time_col: str = "event_time", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Bound window state with an event-time watermark of ``delay``.

    Windows that end before the watermark are finalised and their state dropped, and
    records that would only update such windows are discarded.  Lateness is judged per
    window, so a late record can miss some of its sliding windows and count in others.
    """
    return stream.withWatermark(time_col, delay)


def severity_window_counts(
    stream: DataFrame,
    time_col: str = "event_time",
    size: str = WINDOW_SIZE,
    slide: str = WINDOW_SLIDE,
    keys: Sequence[str] = ("estado",),
) -> DataFrame:
    """Messages per time window and raw ``keys``, flattened to window_start/window_end.

    Windows are half-open and aligned to the epoch; with a slide shorter than the size
    each record falls in ``size / slide`` windows.  A record with a null time joins none.
    """
    counts = stream.groupBy(F.window(F.col(time_col), size, slide).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias("count")
    )
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *keys,
        "count",
    )


def sliding_severity_counts(stream: DataFrame, time_col: str = "event_time") -> DataFrame:
    """5-minute windows sliding every minute, per raw severity."""
    return severity_window_counts(stream, time_col, WINDOW_SIZE, WINDOW_SLIDE)


def tumbling_severity_counts(stream: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Back-to-back 5-minute windows per raw severity; each record falls in exactly one."""
    return severity_window_counts(stream, time_col, WINDOW_SIZE, WINDOW_SIZE)


def dept_severity_counts(stream: DataFrame, time_col: str = "event_time") -> DataFrame:
    """5-minute windows sliding every minute, per raw department and severity."""
    return severity_window_counts(stream, time_col, keys=("departamento_nom", "estado"))


def outbreak_sessions(stream: DataFrame, time_col: str = "event_time", gap: str = OUTBREAK_GAP) -> DataFrame:
    """Runs of cases in a municipality, each at most ``gap`` after the one before.

    A late case may lengthen a run or join two, so no run is ever final: the state keeps all
    of them and each micro-batch emits the whole table (complete output).  To add up a busy
    municipality before the shuffle, set
    ``spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition``.
    """
    places = ["departamento_nom", "ciudad_municipio_nom"]
    # a session ends before its gap is over, while a case just at the gap still belongs to the run
    session = F.session_window(F.col(time_col), f"{gap} 1 microsecond")
    runs = stream.filter(F.col(time_col).isNotNull()).groupBy(session.alias("session"), *places).agg(
        F.min(time_col).alias("first_case"), F.max(time_col).alias("last_case"), F.count(F.lit(1)).alias("count")
    )
    return runs.select(*places, "first_case", "last_case", "count")


def without_redeliveries(records: DataFrame, horizon: str = REDELIVERY_HORIZON) -> DataFrame:
    """Topic records whose payload was not seen within ``horizon`` before.

    Payloads are compared by hash, so long ones do not fill the state, which forgets them
    once the horizon has passed.  Null payloads equal each other.
    """
    payload = F.coalesce(F.sha2("value", 256), F.lit(""))
    seen = records.withColumn("payload", payload).withWatermark("timestamp", horizon)
    return seen.dropDuplicatesWithinWatermark(["payload"]).drop("payload")


def order_window_updates(batch: DataFrame) -> DataFrame:
    """Sort one emitted micro-batch by window start, then severity (nulls first).

    Update output cannot be sorted by the streaming query itself, so the sort runs on
    each micro-batch as it is emitted.
    """
    return batch.orderBy(F.col("window_start").asc(), F.col("estado").asc_nulls_first())
