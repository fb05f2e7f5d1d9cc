"""Records that windowed counts with a watermark leave out, kept as an output of their own.

The watermark at a record follows from the records with earlier timestamps alone, not from the
micro-batch that happens to hold it.  So the split between on time and late is the same for
any micro-batches and after a restart, as long as records arrive in timestamp order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from casewatch import schemas
from casewatch.functions.dates import parse_event_time
from casewatch.functions.payloads import parse_case_json
from casewatch.streaming.sinks import BATCH_COLUMN

WINDOW_MINUTES = 5
WATERMARK_MINUTES = 10
_MINUTE = 60_000_000  # microseconds
_FIELDS = T.StructType([f for f in schemas.MESSAGE_SCHEMA.fields if f.name in ("fecha_reporte_web", "estado")])
# the last timestamp taken in, the latest event time before it, and the latest one at it
_PROGRESS = "timestamp timestamp, before timestamp, latest timestamp"


def _minute(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(_MINUTE))


def _latest_before(events: DataFrame) -> DataFrame:
    """Per timestamp, the latest event time at it and the latest one at all earlier ones.

    The running maximum goes over the minutes, which are few, and then within each minute,
    so no task orders all timestamps.
    """
    ticks = events.groupBy("timestamp").agg(F.max("event_time").alias("latest")).withColumn("minute", _minute(F.col("timestamp")))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    minutes = ticks.groupBy("minute").agg(F.max("latest").alias("latest"))
    minutes = minutes.select("minute", F.max("latest").over(earlier.orderBy("minute")).alias("before_minute"))
    within = F.max("latest").over(earlier.partitionBy("minute").orderBy("timestamp"))
    return ticks.join(minutes, "minute").select("timestamp", "latest", F.greatest("before_minute", within).alias("before"))


def with_missed_windows(events: DataFrame, seen: DataFrame) -> DataFrame:
    """Add to each event its watermark and how many of its sliding windows that has closed.

    ``seen`` is the result of :func:`_latest_before`.  Events without a time miss none.
    """
    watermark = F.col("before") - F.expr(f"INTERVAL {WATERMARK_MINUTES} MINUTES")
    closed = _minute(F.col("watermark")) - _minute(F.col("event_time"))
    missed = F.greatest(F.lit(0), F.least(F.lit(WINDOW_MINUTES), F.coalesce(closed, F.lit(0)))).cast("int")
    judged = events.join(seen.select("timestamp", "before"), "timestamp").withColumn("watermark", watermark)
    return judged.withColumn("missed_windows", missed).drop("before")


def _counts_on_time(judged: DataFrame) -> DataFrame:
    """Events per severity in those of their sliding windows that are still open."""
    # a window's end follows the event's minute by one to five minutes; the first ones close first
    minute = _minute(F.col("event_time"))
    ends = F.sequence(minute + F.col("missed_windows") + 1, minute + WINDOW_MINUTES)
    open_ends = judged.filter(F.col("event_time").isNotNull() & (F.col("missed_windows") < WINDOW_MINUTES)).select(
        "estado", F.explode(ends).alias("end")
    )
    at = lambda minute: F.timestamp_micros((minute * F.lit(_MINUTE)).cast("long"))
    counts = open_ends.groupBy("end", "estado").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(at(F.col("end") - WINDOW_MINUTES).alias("window_start"), at(F.col("end")).alias("window_end"), "estado", "count")


def start_late_messages(
    records: DataFrame, checkpoint: str, path: str, available_now: bool = False, query_name: str | None = None
) -> StreamingQuery:
    """Split a stream of topic records, in timestamp order, into late ones and window counts.

    ``path/late`` gets the records that miss a window, ``path/counts`` each micro-batch's
    share of the window counts (see :func:`on_time_counts`), and ``path/progress`` the latest
    event times so far, from which the next micro-batch goes on.  Each micro-batch replaces
    what an earlier attempt at it wrote.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        case = parse_case_json(F.col("value").cast("string"), _FIELDS)
        events = batch.select("partition", "offset", "timestamp", "value", case.alias("case")).select(
            "partition", "offset", "timestamp", "value", "case.estado", parse_event_time(F.col("case.fecha_reporte_web")).alias("event_time")
        )
        times = events.select("timestamp", "event_time")
        if batch_id:
            last = batch.sparkSession.read.schema(_PROGRESS).parquet(f"{path}/progress/{BATCH_COLUMN}={batch_id - 1}")
            last = last.filter(F.col("timestamp").isNotNull())
            just_before = F.col("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
            times = times.union(last.select("timestamp", "latest")).union(last.select(just_before, "before"))
        seen = _latest_before(times)
        judged = with_missed_windows(events, seen).persist()
        late = judged.filter("missed_windows > 0").select("partition", "offset", "event_time", "watermark", "missed_windows", "value")
        newest = seen.agg(F.max_by(F.struct("timestamp", "before", "latest"), "timestamp").alias("last")).select("last.*")
        for name, table in (("late", late), ("counts", _counts_on_time(judged)), ("progress", newest)):
            table.write.mode("overwrite").parquet(f"{path}/{name}/{BATCH_COLUMN}={batch_id}")
        judged.unpersist()

    writer = records.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def late_messages(spark: SparkSession, path: str) -> DataFrame:
    """The late records that :func:`start_late_messages` kept."""
    return spark.read.parquet(f"{path}/late").drop(BATCH_COLUMN)


def on_time_counts(spark: SparkSession, path: str) -> DataFrame:
    """Events per severity and sliding window without the late ones, over all micro-batches."""
    parts = spark.read.parquet(f"{path}/counts")
    return parts.groupBy("window_start", "window_end", "estado").agg(F.sum("count").alias("count"))
