"""The live report job: reports of the historical cases, kept current as messages arrive.

What is stored is not only the reports but the counts behind them, for every group.  Each
micro-batch adds the counts of its own messages and cuts the reports anew, so a department
outside the historical top list can enter it, and no case is read twice.  Every micro-batch
leaves a version of its own; all but the first and the last two may be deleted while the job
is stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casewatch import schemas
from casewatch.operators.cleaning import clean_case_messages
from casewatch.operators.messages import decode_cases
from casewatch.operators.reports import merged_groups, report_groups, reports_from_groups
from casewatch.streaming.sinks import BATCH_COLUMN, latest_version

_HISTORY = -1  # the version that the first micro-batch, number 0, builds on


def _is_stored(spark: SparkSession, path: str) -> bool:
    try:
        return not spark.read.schema("report string").parquet(path).isEmpty()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def start_live_reports(
    history: DataFrame,
    records: DataFrame,
    checkpoint: str,
    path: str,
    top_departments: int = schemas.TOP_DEPARTMENTS,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Store the reports of the clean ``history`` cases, then update them from topic records.

    Started again with the same checkpoint and path, the job goes on where it stopped: the
    history is not read again, and no record is skipped or counted twice.  Read the result
    with :func:`live_reports`.
    """
    spark = history.sparkSession

    def store(groups: DataFrame, version: int) -> None:
        stored = f"{path}/groups/{BATCH_COLUMN}={version}"
        groups.write.mode("overwrite").parquet(stored)
        # a bounded number of rows in one file, which appears whole or not at all
        reports = reports_from_groups(spark.read.schema(groups.schema).parquet(stored), top_departments)
        reports.coalesce(1).write.mode("overwrite").parquet(f"{path}/reports/{BATCH_COLUMN}={version}")

    def update(batch: DataFrame, batch_id: int) -> None:
        new = report_groups(clean_case_messages(decode_cases(batch)))
        before = spark.read.schema(new.schema).parquet(f"{path}/groups/{BATCH_COLUMN}={batch_id - 1}")
        store(merged_groups(before.unionByName(new)), batch_id)

    if not _is_stored(spark, f"{path}/reports/{BATCH_COLUMN}={_HISTORY}"):
        store(report_groups(history), _HISTORY)
    writer = records.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def live_reports(spark: SparkSession, path: str) -> DataFrame:
    """The stacked reports after the last micro-batch: report, group_1, group_2, value."""
    return latest_version(spark, f"{path}/reports")
