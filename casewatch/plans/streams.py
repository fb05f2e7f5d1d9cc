"""The streaming jobs: running department counts and sliding severity windows.

Run against a live topic with
``python -m casewatch.plans.streams --brokers HOST:PORT --checkpoint DIR [--windows]``
(Spark's Kafka connector must be on the classpath).  Both jobs also accept any stream
of topic records, such as a replayed archive, through the ``start_*`` functions.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch import schemas
from casewatch.functions.payloads import parse_case_json
from casewatch.operators.cleaning import complete_case, prepare_cases
from casewatch.operators.messages import decode_cases
from casewatch.sources.topic import read_case_topic
from casewatch.streaming.counts import (
    WATERMARK_DELAY,
    dept_leaderboard,
    order_window_updates,
    sliding_severity_counts,
    with_event_time,
    with_lateness,
    with_processing_time,
)
from casewatch.streaming.sinks import write_snapshots, write_updates


def department_counts(records: DataFrame) -> DataFrame:
    """Topic records -> decoded cases stamped with processing time -> running count per
    raw department name, sorted by count descending then name."""
    return dept_leaderboard(with_processing_time(decode_cases(records)))


def start_department_counts(
    records: DataFrame,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    available_now: bool = False,
    query_name: str | None = "department_counts",
) -> StreamingQuery:
    """Start the department count stream, emitting the complete sorted table (20 rows,
    untruncated, on the console) every micro-batch.  Offsets and counts live in
    ``checkpoint``, so starting again with it resumes the same counts.  Only one active
    query may carry a given ``query_name``; pass None to run several at once."""
    return write_snapshots(
        department_counts(records),
        checkpoint,
        sink=sink,
        path=path,
        rows=20,
        available_now=available_now,
        query_name=query_name,
    )


def severity_windows(records: DataFrame, time_col: str = "event_time", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Topic records -> counts per raw severity in 5-minute windows sliding every minute,
    with a ``delay`` watermark on ``time_col`` (``event_time``: the message's report
    time; ``processing_timestamp``: when its micro-batch ran)."""
    decoded = with_processing_time(with_event_time(decode_cases(records, ("fecha_reporte_web", "estado"))))
    return sliding_severity_counts(with_lateness(decoded, time_col, delay), time_col)


def start_severity_windows(
    records: DataFrame,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    time_col: str = "event_time",
    delay: str = WATERMARK_DELAY,
    available_now: bool = False,
    query_name: str | None = "severity_windows",
) -> StreamingQuery:
    """Start the windowed severity stream in update output: each micro-batch emits the
    windows it changed, sorted by window then severity.  Windows older than the
    watermark are finalised and leave the state store."""
    return write_updates(
        severity_windows(records, time_col, delay),
        checkpoint,
        sink=sink,
        path=path,
        order=order_window_updates,
        available_now=available_now,
        query_name=query_name,
    )


def relayed_messages(
    records: DataFrame, clean_topic: str = schemas.CLEAN_TOPIC, rejected_topic: str = schemas.REJECTED_TOPIC
) -> DataFrame:
    """Topic records -> keyless records (key, value, topic) to publish, one for each.

    A usable case is cleaned and sent as JSON to ``clean_topic``, with its dates in the form
    that case messages use.  Any other record goes to ``rejected_topic`` as it came.
    """
    case = parse_case_json(F.col("value").cast("string"))
    fields = records.select(F.col("value").alias("payload"), case.alias("case")).select("payload", "case.*")
    prepared = prepare_cases(fields)
    columns = [c for c in prepared.columns if c != "payload"]
    options = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd'T00:00:00.000'"}
    usable = complete_case()
    return prepared.select(
        F.lit(None).cast("binary").alias("key"),
        F.when(usable, F.to_json(F.struct(*columns), options).cast("binary")).otherwise(F.col("payload")).alias("value"),
        F.when(usable, clean_topic).otherwise(rejected_topic).alias("topic"),
    )


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Count new case messages as they arrive.")
    parser.add_argument("--brokers", required=True, help="bootstrap servers of the topic")
    parser.add_argument("--topic", default=schemas.CASE_TOPIC, help=f"topic to subscribe to (default {schemas.CASE_TOPIC})")
    parser.add_argument("--checkpoint", required=True, help="shared folder for offsets and state")
    parser.add_argument("--windows", action="store_true", help="also run the windowed severity counts")
    parser.add_argument(
        "--time-col",
        choices=("event_time", "processing_timestamp"),
        default="event_time",
        help="window by the report time of a message, or by when it is processed",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("case-streaming-counts").getOrCreate()
    records = read_case_topic(spark, args.brokers, args.topic)
    start_department_counts(records, f"{args.checkpoint}/department_counts")
    if args.windows:
        start_severity_windows(records, f"{args.checkpoint}/severity_windows", time_col=args.time_col)
    spark.streams.awaitAnyTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
