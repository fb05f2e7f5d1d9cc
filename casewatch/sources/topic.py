"""The case topic: subscribe to it, publish to it, or replay an archive of its records.

A live topic needs Spark's Kafka connector (``spark-sql-kafka-0-10`` matching the Spark
build) on the classpath.  An archive of topic records stored as Parquet, in the same
record layout, replays through the file stream source; every operator downstream only
needs a binary ``value`` column, so it runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewatch import schemas
from casewatch.operators.messages import encode_cases, topic_records


def topic_reader_options(
    brokers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool | None = None,
) -> dict[str, str]:
    """Options of a subscription to one topic; by default only new records are read."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if fail_on_data_loss is not None:
        options["failOnDataLoss"] = str(fail_on_data_loss).lower()
    return options


def read_case_topic(
    spark: SparkSession,
    brokers: str,
    topic: str = schemas.CASE_TOPIC,
    starting_offsets: str = "latest",
    **extra: str,
) -> DataFrame:
    """Subscribe to one topic and stream its raw records (key, value, topic, partition,
    offset, timestamp, timestampType).  Nothing is decoded or deduplicated.

    Reading starts at the latest offsets; a query with a checkpoint resumes from its own
    stored offsets instead, so a restart neither skips nor repeats records.  One task
    reads each topic partition; pass ``minPartitions`` or ``maxOffsetsPerTrigger`` in
    ``extra`` to split or pace the work.
    """
    options = topic_reader_options(brokers, topic, starting_offsets)
    options.update(extra)
    return spark.readStream.format("kafka").options(**options).load()


def read_topic_archive(
    spark: SparkSession,
    directory: str,
    topic: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream archived topic records (Parquet files in the topic record layout).

    Files are taken oldest first; ``max_files_per_trigger`` paces the replay so that each
    micro-batch takes a bounded slice.  ``topic`` keeps one topic's records and
    ``file_glob`` picks files by name inside ``directory``.
    """
    reader = spark.readStream.schema(schemas.TOPIC_RECORD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(directory)
    if topic is not None:
        records = records.filter(F.col("topic") == topic)
    return records


def case_messages(cases: DataFrame) -> DataFrame:
    """Case rows -> keyless topic records (null ``key``, JSON ``value`` bytes)."""
    return topic_records(encode_cases(cases))


def publish_cases(
    cases: DataFrame,
    topic: str = schemas.CASE_TOPIC,
    brokers: str | None = None,
    archive_dir: str | None = None,
) -> None:
    """Publish every row of a case table as one keyless JSON message.

    With ``brokers`` the records go to the live topic through the Kafka sink; with
    ``archive_dir`` they are appended to a Parquet archive of the topic (key, value,
    topic).  Each task writes its own rows, so nothing passes through the driver.
    """
    records = case_messages(cases)
    if brokers:
        (
            records.write.format("kafka")
            .option("kafka.bootstrap.servers", brokers)
            .option("topic", topic)
            .save()
        )
    elif archive_dir:
        records.withColumn("topic", F.lit(topic)).write.mode("append").parquet(archive_dir)
    else:
        raise ValueError("publish_cases needs brokers or archive_dir")


def publish_case_stream(
    cases: DataFrame,
    checkpoint: str,
    topic: str = schemas.CASE_TOPIC,
    brokers: str | None = None,
    archive_dir: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish a stream of case rows, one keyless JSON message per row.

    The query's checkpoint records which input was published, so a restart neither
    skips nor repeats a micro-batch's rows (the Kafka sink itself is at-least-once; the
    archive file sink is exactly-once).
    """
    records = case_messages(cases).withColumn("topic", F.lit(topic))
    return publish_record_stream(records, checkpoint, brokers, archive_dir, available_now)


def publish_record_stream(
    records: DataFrame,
    checkpoint: str,
    brokers: str | None = None,
    archive_dir: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Publish a stream of records (key, value, topic), each to the topic that it names."""
    if brokers:
        writer = records.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
    elif archive_dir:
        writer = records.writeStream.format("parquet").option("path", archive_dir)
    else:
        raise ValueError("publishing a stream needs brokers or archive_dir")
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_published(spark: SparkSession, archive_dir: str, topic: str = schemas.CASE_TOPIC) -> DataFrame:
    """Read back the records :func:`publish_cases` appended to an archive."""
    return spark.read.parquet(archive_dir).filter(F.col("topic") == topic).select("key", "value")
