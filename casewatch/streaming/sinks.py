"""Streaming sinks: complete snapshots, update batches and appended rows.

Every sink takes a checkpoint folder: the query keeps its source offsets and its
aggregation state there, so a stopped or failed query restarts where it left off
without skipping or recounting a record.  Table sinks write each micro-batch
idempotently (a rerun of batch N rewrites exactly what batch N wrote), which keeps the
output exactly-once when a micro-batch is retried after an executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.readwriter import DataStreamWriter

BATCH_COLUMN = "batch_id"


def _finish(writer: DataStreamWriter, checkpoint: str, available_now: bool, query_name: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_snapshots(
    result: DataFrame,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    rows: int = 20,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Emit the whole result table every micro-batch (complete output).

    ``sink="console"`` prints ``rows`` untruncated rows per micro-batch; ``sink="table"``
    replaces the Parquet table at ``path`` with each micro-batch's full snapshot.  The
    replacement is not atomic, so read the table between runs or after the query stops;
    readers that must follow a running query should use :func:`write_updates` instead.
    """
    writer = result.writeStream.outputMode("complete")
    if sink == "console":
        writer = writer.format("console").option("numRows", str(rows)).option("truncate", "false")
    elif sink == "table":
        if not path:
            raise ValueError("a table sink needs a path")
        writer = writer.foreachBatch(_replace_table(path))
    else:
        raise ValueError(f"unknown sink {sink!r}")
    return _finish(writer, checkpoint, available_now, query_name)


def _replace_table(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def write_updates(
    result: DataFrame,
    checkpoint: str,
    sink: str = "console",
    path: str | None = None,
    order: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Emit only the result rows that changed in each micro-batch (update output).

    ``order`` sorts each emitted micro-batch (a streaming query cannot sort update output
    itself).  ``sink="table"`` writes micro-batch N to ``path/batch_id=N``, replacing any
    earlier attempt of the same batch.
    """
    writer = result.writeStream.outputMode("update")
    if sink == "console" and order is None:
        writer = writer.format("console").option("truncate", "false")
    elif sink == "console":
        writer = writer.foreachBatch(_show_sorted(order))
    elif sink == "table":
        if not path:
            raise ValueError("a table sink needs a path")
        writer = writer.foreachBatch(_write_batch(path, order))
    else:
        raise ValueError(f"unknown sink {sink!r}")
    return _finish(writer, checkpoint, available_now, query_name)


def _show_sorted(order: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        order(batch).show(truncate=False)

    return show


def _write_batch(path: str, order: Callable[[DataFrame], DataFrame] | None) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        emitted = order(batch) if order is not None else batch
        emitted.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def write_appends(
    stream: DataFrame,
    checkpoint: str,
    path: str,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append every new row to a Parquet folder (exactly-once file sink)."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", path)
    return _finish(writer, checkpoint, available_now, query_name)


def await_drained(query: StreamingQuery) -> None:
    """Block until a query started with ``available_now`` has processed all input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def latest_updates(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The last row emitted per key by a :func:`write_updates` table sink.

    The result equals the complete table at the end of the stream.  ``max_by`` is an
    ordinary partial/final aggregate, so a key updated in every micro-batch costs one
    row per task before the shuffle.
    """
    emitted = spark.read.parquet(path)
    values = [c for c in emitted.columns if c not in keys and c != BATCH_COLUMN]
    latest = emitted.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("row")
    )
    return latest.select(*keys, *[F.col("row").getField(c).alias(c) for c in values])


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The last of the whole tables that a job stored at ``path``, one per micro-batch."""
    versions = spark.read.parquet(path)
    latest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.filter(F.col(BATCH_COLUMN) == F.lit(latest)).drop(BATCH_COLUMN)
