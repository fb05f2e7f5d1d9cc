"""Queries without reference SQL, checked over the real tables: exact round trips and
containment in the table they are drawn from."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.operators import decode_cases
from casewatch.plans import queries

SOURCES = {"cod_etnia": "per_etn_", "grupo_etnico": "nom_grupo_"}


def message_fields(raw):
    return raw.select([F.col(SOURCES.get(f.name, f.name)).alias(f.name) for f in schemas.MESSAGE_SCHEMA.fields])


def as_multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_encoded_cases_decode_to_the_raw_values(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    encoded = queries.encode_cases(spark, tables)
    assert encoded.dtypes == [("value", "string")]
    assert as_multiset(decode_cases(encoded)) == as_multiset(message_fields(queries.case_records(spark, tables)))
    nulls_written = encoded.filter(F.col("value").contains('"fecha_muerte":null')).count()
    assert nulls_written == queries.case_records(spark, tables).filter("fecha_muerte IS NULL").count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_records_read_back(spark, tables_root, folder):
    tables = f"{tables_root}/{folder}"
    published = queries.publish_case_messages(spark, tables)
    assert published.dtypes == [("key", "binary"), ("value", "binary")]
    assert published.filter("key IS NOT NULL").count() == 0
    assert as_multiset(decode_cases(published)) == as_multiset(message_fields(queries.case_records(spark, tables)))


def test_preview_rows_come_from_the_clean_table(spark, tables_root):
    tables = f"{tables_root}/odd"
    preview = as_multiset(queries.preview_clean_cases(spark, tables))
    assert sum(preview.values()) == 5
    clean = as_multiset(queries.clean_cases(spark, tables))
    assert all(clean[row] >= n for row, n in preview.items())


def test_processing_time_stamps(spark, tables_root):
    tables = f"{tables_root}/sf0.001"
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    stamped = queries.with_processing_time(spark, tables)
    assert stamped.columns == [f.name for f in schemas.MESSAGE_SCHEMA.fields] + ["processing_timestamp"]
    rows = stamped.collect()
    assert all(r.processing_timestamp is not None and r.processing_timestamp >= started for r in rows)
    assert len({r.processing_timestamp for r in rows}) == 1
    assert as_multiset(stamped.drop("processing_timestamp")) == as_multiset(queries.decode_cases(spark, tables))


def test_command_line_runs_a_query(tables_root, tmp_path):
    import os
    import subprocess
    import sys
    from pathlib import Path

    repo = str(Path(__file__).resolve().parents[1])
    out = tmp_path / "dept.parquet"
    command = [sys.executable, "-m", "casewatch.plans", "cases_by_dept", f"{tables_root}/sf0.001", "--output", str(out)]
    env = dict(os.environ, PYTHONPATH=repo)
    done = subprocess.run(command, cwd=repo, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(p.name.endswith(".parquet") for p in out.iterdir())
    listed = subprocess.run([sys.executable, "-m", "casewatch.plans", "--help"], cwd=repo, env=env,
                            capture_output=True, text=True, timeout=120)
    assert "normalize_sex" in listed.stdout and "sliding_severity_counts" in listed.stdout
