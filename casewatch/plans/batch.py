"""The batch job: case CSV extract -> clean Parquet table -> count reports.

Run it as ``python -m casewatch.plans.batch --input DIR_OR_FILE ... --output DIR``.

The extract is read once.  One write pass cleans it and stores the clean table as
Parquet while ``observe`` counts the rows read and kept, so the audit costs no extra
scan.  Every report then comes from one grouping-sets aggregate over the stored Parquet
(vectorised, pruned to the seven columns the reports use); the small stacked result is
written once and the five CSV reports are cut from it.  Each output is replaced on a
rerun, and each write is a separate idempotent job, so a lost executor only costs the
retry of its tasks.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.operators.cleaning import clean_cases
from casewatch.operators.reports import case_reports, preview, report_from_suite
from casewatch.sources.case_files import read_cases_csv, write_cases_parquet, write_report_csv


@dataclass
class BatchResult:
    """What one run of the batch job produced."""

    reports: DataFrame
    rows_in: int
    rows_out: int
    clean_path: str
    suite_path: str
    report_paths: dict[str, str] = field(default_factory=dict)

    @property
    def rows_dropped(self) -> int:
        return self.rows_in - self.rows_out


def clean_extract(spark: SparkSession, input_paths: Sequence[str], clean_path: str) -> tuple[int, int]:
    """Read the CSV extract, clean it and store it as Parquet; return (rows_in, rows_out)."""
    read_seen = Observation("cases_read")
    kept_seen = Observation("cases_kept")
    raw = read_cases_csv(spark, *input_paths).observe(read_seen, F.count(F.lit(1)).alias("rows"))
    clean = clean_cases(raw).observe(kept_seen, F.count(F.lit(1)).alias("rows"))
    write_cases_parquet(clean, clean_path)
    return int(read_seen.get["rows"]), int(kept_seen.get["rows"])


def clean_cases_from_csv(spark: SparkSession, input_paths: Sequence[str], clean_path: str) -> DataFrame:
    """Clean the CSV extract into Parquet at ``clean_path`` and return the stored table."""
    clean_extract(spark, input_paths, clean_path)
    return spark.read.parquet(clean_path)


def run_batch_analysis(
    spark: SparkSession,
    input_paths: Sequence[str],
    output_dir: str,
    top_departments: int = schemas.TOP_DEPARTMENTS,
) -> BatchResult:
    """Run the whole batch job and return the stacked report suite.

    Outputs under ``output_dir``: ``cleaned_cases.parquet`` (the clean table),
    ``report_suite.parquet`` (all reports stacked) and one CSV folder with a header per
    count report (``cases_by_dept.csv`` ... ``cases_by_month.csv``).  A missing or
    unreadable input, or a failed write, raises.
    """
    output_dir = output_dir.rstrip("/")
    clean_path = f"{output_dir}/cleaned_cases.parquet"
    rows_in, rows_out = clean_extract(spark, input_paths, clean_path)

    suite_path = f"{output_dir}/report_suite.parquet"
    stored = spark.read.parquet(clean_path)
    case_reports(stored, top_departments).write.mode("overwrite").parquet(suite_path)
    suite = spark.read.parquet(suite_path)

    report_paths = {}
    for name in schemas.COUNT_REPORTS:
        path = f"{output_dir}/{name}.csv"
        write_report_csv(report_from_suite(suite, name), path)
        report_paths[name] = path
    return BatchResult(suite, rows_in, rows_out, clean_path, suite_path, report_paths)


# Rows shown on the console for each output; the stored outputs are never limited.
PREVIEW_ROWS = {"clean": 5, "cases_by_month": 50}
REPORT_PREVIEW_ROWS = 20


def show_results(spark: SparkSession, result: BatchResult) -> None:
    """Print a preview of the clean table and of each saved report."""
    preview(spark.read.parquet(result.clean_path), PREVIEW_ROWS["clean"]).show(truncate=False)
    for name in schemas.COUNT_REPORTS:
        rows = PREVIEW_ROWS.get(name, REPORT_PREVIEW_ROWS)
        print(name)
        report_from_suite(result.reports, name).show(rows, truncate=False)
    means = result.reports.filter(F.col("report") == "mean_age").select("value").first()
    if means is not None and means[0] is not None:
        print(f"mean age: {means[0]:.2f} years")


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Clean the case extract and report on it.")
    parser.add_argument("--input", nargs="+", required=True, help="CSV files or folders of the extract")
    parser.add_argument("--output", required=True, help="folder for the Parquet table and reports")
    parser.add_argument("--top", type=int, default=schemas.TOP_DEPARTMENTS, help="departments in the top list")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("case-batch-analysis").getOrCreate()
    try:
        result = run_batch_analysis(spark, args.input, args.output, args.top)
        print(f"rows read: {result.rows_in}; dropped: {result.rows_dropped}; kept: {result.rows_out}")
        show_results(spark, result)
        return 0
    except Exception as error:
        print(f"batch job failed: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
