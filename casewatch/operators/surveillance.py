"""Epidemiological reports over the clean case table, and quality reports over the raw one.

Each report first counts cases per day, delay, age band or place in partial aggregates.
Whatever ranks or accumulates afterwards sees only those groups, whose number the calendar
or the list of places bounds, never single cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.functions import (
    normalize_contagion,
    normalize_location,
    normalize_outcome,
    normalize_severity,
    normalize_sex,
    parse_case_date,
)
from casewatch.operators.cleaning import with_report_month
from casewatch.operators.reports import age_band, count_by

_RAW_DATES = (
    "fecha_reporte_web", "fecha_de_notificaci_n", "fecha_inicio_sintomas",
    "fecha_muerte", "fecha_diagnostico", "fecha_recuperado",
)
# raw column -> its rule, and what the rule gives for text that it does not know
_RAW_CATEGORIES = {
    "sexo": (normalize_sex, schemas.SEX_DEFAULT),
    "fuente_tipo_contagio": (normalize_contagion, schemas.CONTAGION_DEFAULT),
    "ubicacion": (normalize_location, schemas.LOCATION_DEFAULT),
    "estado": (normalize_severity, schemas.SEVERITY_DEFAULT),
    "recuperado": (normalize_outcome, schemas.OUTCOME_DEFAULT),
}


def fatality_by_age_sex(clean: DataFrame) -> DataFrame:
    """Cases, deaths and their ratio per age band and sex; open outcomes stay in the cases."""
    died = F.count_if(F.col("recuperado") == "Fallecido")
    groups = clean.groupBy(age_band("edad_anios").alias("age_band"), "sexo").agg(F.count("*").alias("cases"), died.alias("deaths"))
    return groups.withColumn("fatality", F.col("deaths") / F.col("cases"))


def daily_case_curve(clean: DataFrame) -> DataFrame:
    """Cases per report day with their seven-day mean and running total, in order of days.

    Days without cases between the first and the last report are there with a count of 0.
    The running total orders one row a day, whatever the number of cases.
    """
    days = count_by(clean, ["fecha_reporte"])
    span = days.agg(F.min("fecha_reporte").alias("first"), F.max("fecha_reporte").alias("last")).filter("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("fecha_reporte"))
    filled = calendar.join(days, "fecha_reporte", "left").select("fecha_reporte", F.coalesce("count", F.lit(0)).alias("count"))
    so_far = Window.orderBy("fecha_reporte")
    return filled.select(
        "fecha_reporte",
        "count",
        F.avg("count").over(so_far.rowsBetween(-6, 0)).alias("mean_7_days"),
        F.sum("count").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
    ).orderBy("fecha_reporte")


def onset_to_report_delay(clean: DataFrame) -> DataFrame:
    """Days from first symptoms to the report, per report month: exact median and 90th percentile.

    Both are the smallest delay that so large a share of the month's cases do not exceed.
    Cases without an onset date are left out; negative delays stay.
    """
    delay = F.datediff("fecha_reporte", "fecha_inicio_sintomas").alias("delay")
    delays = with_report_month(clean.filter(F.col("fecha_inicio_sintomas").isNotNull())).groupBy("anio", "mes", delay).agg(F.count("*").alias("n"))
    month = Window.partitionBy("anio", "mes")
    ranked = delays.withColumn("up_to", F.sum("n").over(month.orderBy("delay"))).withColumn("cases", F.sum("n").over(month))
    reached = lambda percent: F.min(F.when(F.col("up_to") * 100 >= F.col("cases") * percent, F.col("delay")))
    return ranked.groupBy("anio", "mes").agg(F.first("cases").alias("cases"), reached(50).alias("median_days"), reached(90).alias("p90_days"))


def repeated_case_ids(raw: DataFrame) -> DataFrame:
    """Case ids in several rows, with the number of rows and of different rows among them.

    Rows are compared by a digest of all their columns, so that a task sends one short row
    for each version of a case that it holds.
    """
    whole_row = F.sha2(F.to_json(F.struct(*raw.columns), {"ignoreNullFields": "false"}), 256)
    versions = raw.filter(F.col("id_de_caso").isNotNull()).groupBy("id_de_caso", whole_row.alias("version")).agg(F.count("*").alias("n"))
    ids = versions.groupBy("id_de_caso").agg(F.sum("n").alias("row_count"), F.count("*").alias("version_count"))
    return ids.filter("row_count > 1")


def case_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw column, how many values are missing and how many the cleaning cannot use.

    A date is unreadable if it does not parse, and a category if no rule lists it.  Null
    counts as missing only.  All columns are counted in one pass.
    """
    unusable = {c: parse_case_date(c).isNull() for c in _RAW_DATES}
    unusable |= {c: rule(c) == default for c, (rule, default) in _RAW_CATEGORIES.items()}
    counts = []
    for c in raw.columns:
        unreadable = F.count_if(F.col(c).isNotNull() & unusable[c]) if c in unusable else F.lit(0).cast("long")
        counts.append(F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("missing"), unreadable.alias("unreadable")))
    return raw.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))


def full_case_history(clean: DataFrame, clean_messages: DataFrame) -> DataFrame:
    """The extract's cases and the topic's cases as one table, in the extract's columns.

    Messages carry no place codes.  They take the codes that the extract uses most often
    for the same department and municipality names, the smallest codes on a tie.
    """
    names = ["departamento", "municipio"]
    coded = clean.filter(F.col("departamento_cod").isNotNull() & F.col("ciudad_municipio").isNotNull())
    used = count_by(coded, [*names, "departamento_cod", "ciudad_municipio"])
    best = F.min(F.struct((-F.col("count")).alias("rank"), "departamento_cod", "ciudad_municipio")).alias("best")
    codes = used.groupBy(*names).agg(best).select(*names, "best.departamento_cod", "best.ciudad_municipio")
    return clean.unionByName(clean_messages.join(codes, names, "left"), allowMissingColumns=True)
