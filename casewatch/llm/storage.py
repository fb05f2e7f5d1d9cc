"""Intermediate tables of the text operators, kept in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from casewatch.workspace import run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write the table once as Parquet and read it back, which also cuts its lineage.

    The files lie in the shared checkpoint folder, so they outlive any executor.
    """
    path = run_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def task_count(table: DataFrame) -> int:
    """The number of shuffle partitions that the session is set to."""
    return int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
