"""Streaming queries over a message archive of several part files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from casewatch.plans import queries
from casewatch.streaming import counts, sinks

STREAMS = [
    "read_case_topic", "running_dept_counts", "dept_leaderboard", "streaming_dept_counts", "write_updates",
    "sliding_severity_counts", "tumbling_severity_counts", "order_window_updates", "with_processing_time",
    "streaming_dept_severity_windows", "unique_case_counts",
]


@pytest.fixture(scope="module")
def split_tables(spark, tables_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    records = spark.read.parquet(f"{tables_root}/sf0.001/case_messages.parquet")
    records.repartition(3).write.parquet(f"{folder}/case_messages.parquet")
    return folder


@pytest.mark.parametrize("name", STREAMS)
def test_folder_gives_the_same_rows_as_one_file(spark, tables_root, split_tables, name):
    def rows(tables):
        return Counter(map(str, getattr(queries, name)(spark, tables).drop("processing_timestamp").collect()))

    found = rows(split_tables)
    assert found and found == rows(f"{tables_root}/sf0.001")


def test_repeated_payloads_count_once(spark, tables_root, tmp_path):
    """The last record comes back in a later micro-batch."""
    records = spark.read.parquet(f"{tables_root}/sf0.001/case_messages.parquet")
    last = records.orderBy(F.desc("timestamp")).limit(1)
    archive = f"{tmp_path}/archive"
    for part in (records, last.withColumn("offset", F.col("offset") + 1000)):
        part.write.mode("append").parquet(archive)
        stream = counts.without_redeliveries(spark.readStream.schema(records.schema).parquet(archive))
        sinks.await_drained(sinks.write_appends(stream, f"{tmp_path}/checkpoint", f"{tmp_path}/out", available_now=True))
    assert spark.read.parquet(f"{tmp_path}/out").count() == records.select("value").distinct().count()


def test_default_watermark_covers_the_default_window_column(spark, tmp_path):
    """Once the watermark has passed them, old windows leave the state."""
    schema = "event_time timestamp, estado string"
    folder = f"{tmp_path}/events"
    for text in ("2024-02-05 10:00:00", "2024-02-05 12:00:00", "2024-02-05 12:01:00"):
        spark.createDataFrame([(text, "Leve")], "t string, estado string").select(F.col("t").cast("timestamp").alias("event_time"), "estado").write.mode("append").parquet(folder)
        stream = counts.sliding_severity_counts(counts.with_lateness(spark.readStream.schema(schema).parquet(folder)))
        query = sinks.write_updates(stream, f"{tmp_path}/checkpoint", sink="table", path=f"{tmp_path}/out", available_now=True)
        sinks.await_drained(query)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 6  # the windows of 12:00 and 12:01
