"""File sources and sinks of the batch job: the case CSV extract, CSV reports, Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casewatch import schemas

# How the published extract is written: a header line, comma separator, ``"`` as quote
# and as its own escape (``""`` inside quotes is one quote).
CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "multiLine": "false",
    "enforceSchema": "true",
}


def read_cases_csv(spark: SparkSession, *paths: str, recursive: bool = False) -> DataFrame:
    """Read case CSV files with the declared 23-column schema, binding fields by position.

    The first line of every file is a header and is skipped; its names are ignored.  Empty
    fields and integers that do not parse become null, short rows are padded with nulls,
    extra fields are dropped, and text keeps its spaces.  With ``multiLine`` off, files
    split into many tasks at any size; a record broken by a quoted line break gives one
    row per line.  A missing path raises at once (the caller ends the job).

    Paths may be files, folders or patterns.  Only files directly in a folder are read;
    ``recursive`` reads every file below it, ignoring any ``key=value`` folder names.
    """
    if not paths:
        raise ValueError("read_cases_csv needs at least one path")
    reader = spark.read.schema(schemas.RAW_CASE_SCHEMA).options(**CSV_READ_OPTIONS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(list(paths))


def read_case_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored raw case table (Parquet) in the declared column order and types."""
    df = spark.read.parquet(path)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schemas.RAW_CASE_SCHEMA.fields])


# Reports are written the way the extract is: ``"`` quotes a field and doubles itself
# inside one, which any CSV reader understands.
REPORT_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"'}


def write_report_csv(report: DataFrame, path: str) -> None:
    """Save a small report as one CSV file with a header, replacing earlier output.

    Reports hold a bounded number of groups (a top list, a handful of categories, one row
    per month), so they are merged into one ordered file without a shuffle.  Like any
    Spark CSV write, leading and trailing spaces of text values are not written.
    """
    report.coalesce(1).write.mode("overwrite").options(**REPORT_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a report written by :func:`write_report_csv` back with its types."""
    return spark.read.schema(schema).options(**REPORT_CSV_OPTIONS).csv(path)


def write_cases_parquet(clean: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Store the clean case table as Parquet, replacing earlier output.

    Unpartitioned by default; ``partition_by`` (for example the report year and month)
    lets later reports prune files.  A failed write raises.
    """
    writer = clean.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
