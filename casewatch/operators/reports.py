"""Aggregate reports over the clean case table.

Every report is a count (or a mean) grouped by one or two low-cardinality keys.  Spark
plans each as a partial hash aggregate before the shuffle and a final one after it, so a
department holding a third of all rows costs one pre-aggregated row per input task, not
a third of the data in one task.  Ties in every ordering are broken by the group key
ascending (by code point, nulls last) so results are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.operators.cleaning import complete_case, prepare_cases, with_report_month


def order_by_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by descending ``count``, then by the keys ascending with nulls last."""
    return df.orderBy(F.col("count").desc(), *[F.col(k).asc_nulls_last() for k in keys])


def top_groups(df: DataFrame, keys: Sequence[str], n: int = schemas.TOP_DEPARTMENTS) -> DataFrame:
    """Exactly the first ``n`` rows of :func:`order_by_count`; ties at the cut are not kept.

    ``orderBy`` followed by ``limit`` plans as a top-k (``TakeOrderedAndProject``): each
    task keeps its own ``n`` best rows and only those are merged.
    """
    return order_by_count(df, keys).limit(n)


def order_by_month(df: DataFrame) -> DataFrame:
    """Sort by year, then month, ascending."""
    return df.orderBy(F.col("anio").asc_nulls_last(), F.col("mes").asc_nulls_last())


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table, for display.  Stored outputs are never limited."""
    return df.limit(n)


def count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per group, as ``keys`` plus a bigint ``count``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def total_cases(df: DataFrame) -> DataFrame:
    """One row: ``total``, the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("total"))


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """One row: rows_in, rows_dropped, rows_out of the cleaning, from a single scan.

    The kept rows are counted with the same completeness test the cleaning applies, so
    ``rows_in = rows_dropped + rows_out`` holds by construction.
    """
    prepared = prepare_cases(raw)
    counts = prepared.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(complete_case()).alias("rows_out"),
    )
    return counts.select(
        "rows_in",
        (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"),
        "rows_out",
    )


def cases_by_dept(clean: DataFrame, n: int = schemas.TOP_DEPARTMENTS) -> DataFrame:
    """The ``n`` departments with most cases, by name exactly as written."""
    return top_groups(count_by(clean, ["departamento"]), ["departamento"], n)


def cases_by_sex(clean: DataFrame) -> DataFrame:
    """Cases per sex, largest first."""
    return order_by_count(count_by(clean, ["sexo"]), ["sexo"])


def cases_by_status(clean: DataFrame) -> DataFrame:
    """Cases per outcome (the ``recuperado`` column), largest first."""
    return order_by_count(count_by(clean, ["recuperado"]), ["recuperado"])


def cases_by_contagion(clean: DataFrame) -> DataFrame:
    """Cases per contagion type, largest first."""
    return order_by_count(count_by(clean, ["tipo_contagio"]), ["tipo_contagio"])


def cases_by_severity(clean: DataFrame) -> DataFrame:
    """Cases per severity (``estado``), largest first."""
    return order_by_count(count_by(clean, ["estado"]), ["estado"])


def cases_by_location(clean: DataFrame) -> DataFrame:
    """Cases per place of care, largest first."""
    return order_by_count(count_by(clean, ["ubicacion"]), ["ubicacion"])


def cases_by_month(clean: DataFrame) -> DataFrame:
    """Cases per calendar month of the report date, in time order; empty months absent."""
    return order_by_month(count_by(with_report_month(clean), ["anio", "mes"]))


# Ages in years, months and days are all whole multiples of 1/4380 of a year
# (4380 = 12 * 365), so every ``edad_anios`` is a whole number of these units.
AGE_UNITS_PER_YEAR = schemas.MONTHS_PER_YEAR * schemas.DAYS_PER_YEAR


def age_units(age_in_years: Column) -> Column:
    """An age in years as a whole number of 1/4380-year units (exact for clean ages)."""
    return F.rint(age_in_years * AGE_UNITS_PER_YEAR).cast("long")


def mean_from_units(unit_sum: Column, count: Column) -> Column:
    """The mean age from an exact sum of age units and a row count; null for no rows."""
    return unit_sum.cast("double") / (count.cast("double") * AGE_UNITS_PER_YEAR)


def mean_age(clean: DataFrame) -> DataFrame:
    """One row: the mean of ``edad_anios``, not rounded; null for an empty table.

    The ages are summed as whole 1/4380-year units, which is exact, and divided once.
    A sum of doubles would depend on how the rows happen to be split into tasks; this
    mean is the same on any cluster and for any partitioning.
    """
    return clean.agg(
        mean_from_units(F.sum(age_units(F.col("edad_anios"))), F.count("edad_anios")).alias("mean_age")
    )


# The grouping sets of the stacked suite: report name -> its group columns.
_SUITE_GROUPS = {
    "cases_by_dept": ("departamento",),
    "cases_by_sex": ("sexo",),
    "cases_by_status": ("recuperado",),
    "cases_by_contagion": ("tipo_contagio",),
    "cases_by_month": ("anio", "mes"),
    "overall": (),
}
_SUITE_COLUMNS = ("departamento", "sexo", "recuperado", "tipo_contagio", "anio", "mes")

# Hash buckets of department names for the two-step top-n cut of the stacked suite.
TOP_K_BUCKETS = 64


def _grouping_id(group: Sequence[str]) -> int:
    """The value ``grouping_id()`` takes for a grouping set: one bit per unused column."""
    width = len(_SUITE_COLUMNS)
    return sum(1 << (width - 1 - i) for i, c in enumerate(_SUITE_COLUMNS) if c not in group)


def _report_name(gid: Column) -> Column:
    expr = None
    for name, group in _SUITE_GROUPS.items():
        expr = (F.when if expr is None else expr.when)(gid == _grouping_id(group), F.lit(name))
    return expr


def case_reports(clean: DataFrame, n: int = schemas.TOP_DEPARTMENTS) -> DataFrame:
    """The whole report suite as one stacked table (report, group_1, group_2, value).

    Reports: ``total`` and ``mean_age`` (no groups), the top-``n`` ``cases_by_dept``,
    ``cases_by_sex``, ``cases_by_status``, ``cases_by_contagion`` and ``cases_by_month``
    (group_1 the year, group_2 the month, as text).  Values are doubles.

    The plan is a single pipeline over one scan of the clean table:

    * one grouping-sets aggregate computes every report's groups at once, partially
      before the shuffle, so only pre-aggregated groups cross the network;
    * a seed row of weight 0 guarantees the overall group exists, so an empty table
      still reports a total of 0 and a null mean;
    * a two-step row number over the aggregated groups only (never over cases) applies
      the top-``n`` department cut, first within hash buckets of names, then over the
      survivors, so no task ranks an unbounded number of names;
    * a generator turns each kept group into its output rows.
    """
    return reports_from_groups(report_groups(clean), n)


def report_groups(clean: DataFrame) -> DataFrame:
    """The count and summed age of every group of every report, which later ones can add to."""
    spark = clean.sparkSession
    monthly = with_report_month(clean).select(*_SUITE_COLUMNS, "edad_anios", F.lit(1).alias("weight"))
    seed = spark.range(0, 1, 1, 1).select(
        *[F.lit(None).cast(monthly.schema[c].dataType).alias(c) for c in _SUITE_COLUMNS],
        F.lit(None).cast("double").alias("edad_anios"),
        F.lit(0).alias("weight"),
    )
    return (
        monthly.unionByName(seed)
        .groupingSets([list(g) for g in _SUITE_GROUPS.values()], *_SUITE_COLUMNS)
        .agg(
            F.sum("weight").alias("n"),
            F.sum(age_units(F.col("edad_anios"))).alias("age_units"),
            F.grouping_id().alias("gid"),
        )
    )


def merged_groups(groups: DataFrame) -> DataFrame:
    """Add up the groups of several :func:`report_groups` results."""
    return groups.groupBy(*_SUITE_COLUMNS, "gid").agg(F.sum("n").alias("n"), F.sum("age_units").alias("age_units"))


def reports_from_groups(groups: DataFrame, n: int = schemas.TOP_DEPARTMENTS) -> DataFrame:
    """Cut the stacked suite of :func:`case_reports` from its groups."""
    gid = F.col("gid")
    overall, depts, months = (
        _grouping_id(_SUITE_GROUPS[r]) for r in ("overall", "cases_by_dept", "cases_by_month")
    )
    kept = groups.filter((F.col("n") > 0) | (gid == overall))
    # Top-n departments in two bounded steps: the best n within each of a fixed number of
    # hash buckets of names, then the best n of those survivors.  The overall top n is
    # always among the survivors, and no task ranks more than one bucket's names or
    # n * buckets rows, however many distinct names there are.
    order = [F.col("n").desc(), F.col("departamento").asc_nulls_last()]
    bucket = F.when(gid == depts, F.pmod(F.hash("departamento"), F.lit(TOP_K_BUCKETS))).otherwise(F.lit(0))
    in_bucket = F.row_number().over(Window.partitionBy("gid", "bucket").orderBy(*order))
    survivors = (
        kept.withColumn("bucket", bucket)
        .withColumn("rank", in_bucket)
        .filter((gid != depts) | (F.col("rank") <= n))
    )
    overall_rank = F.row_number().over(Window.partitionBy("gid").orderBy(*order))
    ranked = survivors.withColumn("rank", overall_rank).filter((gid != depts) | (F.col("rank") <= n))

    def stacked(report: Column, group_1: Column, group_2: Column, value: Column) -> Column:
        return F.struct(
            report.alias("report"),
            group_1.cast("string").alias("group_1"),
            group_2.cast("string").alias("group_2"),
            value.cast("double").alias("value"),
        )

    no_group = F.lit(None).cast("string")
    group_1 = F.coalesce(
        *[F.col(c).cast("string") for c in ("departamento", "sexo", "recuperado", "tipo_contagio", "anio")]
    )
    group_2 = F.when(gid == months, F.col("mes").cast("string"))
    mean = F.when(F.col("n") > 0, mean_from_units(F.col("age_units"), F.col("n")))
    rows = F.when(
        gid == overall,
        F.array(
            stacked(F.lit("total"), no_group, no_group, F.col("n")),
            stacked(F.lit("mean_age"), no_group, no_group, mean),
        ),
    ).otherwise(F.array(stacked(_report_name(gid), group_1, group_2, F.col("n"))))
    return ranked.select(F.inline(rows))


def report_from_suite(suite: DataFrame, report: str) -> DataFrame:
    """One count report, with its own columns and order, cut out of the stacked suite."""
    value = F.col("value").cast("bigint").alias("count")
    rows = suite.filter(F.col("report") == report)
    if report == "cases_by_month":
        return order_by_month(
            rows.select(F.col("group_1").cast("int").alias("anio"), F.col("group_2").cast("int").alias("mes"), value)
        )
    key = {
        "cases_by_dept": "departamento",
        "cases_by_sex": "sexo",
        "cases_by_status": "recuperado",
        "cases_by_contagion": "tipo_contagio",
    }[report]
    return order_by_count(rows.select(F.col("group_1").alias(key), value), [key])


AGE_BANDS = (0, 10, 20, 30, 40, 50, 60, 70, 80, 90)  # lower limits; the last has no upper one


def dept_month_trend(clean: DataFrame) -> DataFrame:
    """Clean cases per department name as written, and year and month of the report date."""
    return count_by(with_report_month(clean), ["departamento", "anio", "mes"])


def age_band(age: str) -> Column:
    """The ten-year band of an age column, such as ``20-29``; null for negative ages."""
    band = F.lit(None).cast("string")
    for low in AGE_BANDS:
        name = f"{low}+" if low == AGE_BANDS[-1] else f"{low}-{low + 9}"
        band = F.when(F.col(age) >= low, name).otherwise(band)
    return band


def age_band_counts(clean: DataFrame) -> DataFrame:
    """Clean cases per ten-year band of ``edad_anios``; negative ages form a null band."""
    return count_by(clean.select(age_band("edad_anios").alias("age_band")), ["age_band"])
