"""The merge job: published case extracts, one after another -> one current row per case.

Run it as ``python -m casewatch.plans.extracts --input DIR --output DIR`` whenever new CSV
extracts have arrived in the input folder.  It takes in only those that it has not taken in
before, which its checkpoint remembers.

Every run stores the whole current table anew, in a folder of its own, and leaves earlier
ones as they are; all but the latest may be removed between runs.  A run that fails midway
is repeated by the next one with the same result.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.operators.cleaning import clean_cases
from casewatch.sources.case_files import CSV_READ_OPTIONS
from casewatch.streaming.sinks import BATCH_COLUMN, await_drained, latest_version

EXTRACT = "extracto"  # the file that a current row came from
_BLOCK = "block"  # where in its file a row's split starts


def latest_rows(rows: DataFrame) -> DataFrame:
    """Of each case id the last row, by extract name and then by place in the file.

    Rows without an id are all kept.  ``rows`` are clean cases with ``extracto`` and ``block``,
    and the rows of a block stand in file order.
    """
    columns = [c for c in rows.columns if c != _BLOCK]
    numbered = rows.withColumn("row", F.monotonically_increasing_id())
    # a number of its own keeps each row without an id apart, and spreads them over all tasks
    own = F.when(F.col("id_de_caso").isNull(), F.col("row")).alias("own")
    last = F.max_by(F.struct(*columns), F.struct(EXTRACT, _BLOCK, "row")).alias("last")
    return numbered.groupBy("id_de_caso", own).agg(last).select("last.*")


def merge_extracts(spark: SparkSession, extracts_dir: str, output_dir: str) -> DataFrame:
    """Take in the new CSV files of ``extracts_dir`` and return the current case table.

    The table has the columns of the clean case table and ``extracto``, the name of the file
    that the row came from.  A later row of a case replaces an earlier one whole; rows that
    the cleaning drops replace nothing, and cases missing from later extracts stay.  An
    extract that cannot be read, or a failed write, raises.
    """
    output_dir = output_dir.rstrip("/")
    tables = f"{output_dir}/cases"
    reader = spark.readStream.schema(schemas.RAW_CASE_SCHEMA).options(**CSV_READ_OPTIONS)
    # files of any age are new if they were not taken in before
    files = reader.option("maxFileAge", "36500d").csv(extracts_dir)
    source = files.select("*", F.col("_metadata.file_name").alias(EXTRACT), F.col("_metadata.file_block_start").alias(_BLOCK))

    def merge(batch: DataFrame, batch_id: int) -> None:
        clean = clean_cases(batch)
        rows = clean.select(*[c for c in clean.columns if c not in (EXTRACT, _BLOCK)], EXTRACT, _BLOCK)
        if batch_id:
            stored = batch.sparkSession.read.schema(rows.drop(_BLOCK).schema).parquet(f"{tables}/{BATCH_COLUMN}={batch_id - 1}")
            rows = rows.unionByName(stored.withColumn(_BLOCK, F.lit(-1).cast("long")))
        latest_rows(rows).write.mode("overwrite").parquet(f"{tables}/{BATCH_COLUMN}={batch_id}")

    writer = source.writeStream.foreachBatch(merge).option("checkpointLocation", f"{output_dir}/checkpoint")
    await_drained(writer.trigger(availableNow=True).start())
    return current_cases(spark, output_dir)


def current_cases(spark: SparkSession, output_dir: str) -> DataFrame:
    """The case table as the last run of :func:`merge_extracts` left it."""
    return latest_version(spark, f"{output_dir.rstrip('/')}/cases")


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Merge new case extracts into the current case table.")
    parser.add_argument("--input", required=True, help="folder in which the CSV extracts arrive")
    parser.add_argument("--output", required=True, help="folder for the case table and the job's progress")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("case-extract-merge").getOrCreate()
    try:
        print(f"current cases: {merge_extracts(spark, args.input, args.output).count()}")
        return 0
    except Exception as error:
        print(f"merge failed: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
