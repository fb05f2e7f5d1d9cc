"""Run one ready-made query over a folder of case tables.

    python -m casewatch.plans cases_by_dept /data/tables            # show 20 rows
    python -m casewatch.plans case_reports /data/tables --rows 100
    python -m casewatch.plans clean_cases /data/tables --output /data/clean.parquet

Query names are the functions of :mod:`casewatch.plans.queries`; streaming queries
replay the topic archive to the end first.  Streams and written outputs keep their
state under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from casewatch.plans import queries


# Helpers of the queries module that return a stream rather than a result.
STREAM_SOURCES = {"topic_stream"}


def available() -> dict:
    """Query name -> function taking (spark, tables_dir)."""
    found = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or name in STREAM_SOURCES or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            found[name.removesuffix("_query")] = fn
    return found


def main(argv: Sequence[str] | None = None) -> int:
    known = available()
    parser = argparse.ArgumentParser(description="Run one query over a folder of case tables.")
    parser.add_argument("query", choices=sorted(known))
    parser.add_argument("tables_dir", help="folder holding case_records.parquet and case_messages.parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--output", help="write the whole result here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"case-query-{args.query}").getOrCreate()
    try:
        result = known[args.query](spark, args.tables_dir)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
        return 0
    except Exception as error:
        print(f"query {args.query} failed: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
