"""Every query that has reference SQL returns what DuckDB returns for that SQL."""

import pytest
from comparison import differences, duckdb_rows, multiset, spark_rows

from casewatch.plans import queries, sql


def query_function(name):
    return getattr(queries, f"{name}_query", None) or getattr(queries, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, tables_root, folder, name):
    tables = f"{tables_root}/{folder}"
    columns, rows = spark_rows(query_function(name)(spark, tables))
    expected_columns, expected_rows = duckdb_rows(tables, sql.load(name))
    assert columns == expected_columns
    expected, actual = multiset(expected_rows), multiset(rows)
    assert actual == expected, differences(expected, actual)


def test_sorted_queries_keep_their_order(spark, tables_root):
    tables = f"{tables_root}/odd"
    for name, keys in [("cases_by_dept", "departamento"), ("cases_by_sex", "sexo"), ("dept_leaderboard", "departamento_nom"),
                       ("streaming_dept_counts", "departamento_nom")]:
        got = [(r[keys], r["count"]) for r in query_function(name)(spark, tables).collect()]
        assert got == sorted(got, key=lambda kv: (-kv[1], kv[0] is None, kv[0] or "")), name
    months = [(r.anio, r.mes) for r in queries.cases_by_month(spark, tables).collect()]
    assert months == sorted(months)
