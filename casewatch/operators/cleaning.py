"""DataFrame -> DataFrame steps that turn raw case rows into the clean case table.

Every step is a lazy projection or filter, so a chain of them collapses into one
projection and one filter inside a single whole-stage-codegen stage.  The same steps
serve the extract's 23-column layout and the 19-column message layout: each one touches
only the columns present.  Nothing here deduplicates; repeated rows and ids stay.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.functions.age import age_in_years
from casewatch.functions.categories import (
    normalize_contagion,
    normalize_location,
    normalize_outcome,
    normalize_severity,
    normalize_sex,
)
from casewatch.functions.dates import parse_case_date


def rename_case_columns(df: DataFrame) -> DataFrame:
    """Give the raw columns their clean names in one projection, keeping their order.

    The renames apply together, so the code column becomes ``departamento_cod`` while the
    department name becomes ``departamento``.
    """
    return df.select([F.col(c).alias(schemas.CASE_RENAMES.get(c, c)) for c in df.columns])


def parse_case_dates(df: DataFrame, columns: Iterable[str] = schemas.CASE_DATE_COLUMNS) -> DataFrame:
    """Replace each date-time text column present with its date (null when invalid)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_case_date(F.col(c)) for c in present})


_CATEGORY_RULES = {
    "sexo": normalize_sex,
    "estado": normalize_severity,
    "recuperado": normalize_outcome,
    "tipo_contagio": normalize_contagion,
    "ubicacion": normalize_location,
}


def normalize_categories(df: DataFrame) -> DataFrame:
    """Map sexo, estado, recuperado, tipo_contagio and ubicacion to canonical values."""
    present = {c: rule(F.col(c)) for c, rule in _CATEGORY_RULES.items() if c in df.columns}
    return df.withColumns(present)


def with_age_in_years(df: DataFrame) -> DataFrame:
    """Append ``edad_anios`` and drop the raw ``edad`` and ``unidad_medida``."""
    return df.withColumn("edad_anios", age_in_years("edad", "unidad_medida")).drop("edad", "unidad_medida")


def complete_case(required: Iterable[str] = schemas.REQUIRED_CASE_COLUMNS) -> Column:
    """True when every required column is non-null.

    Written as plain ``IS NOT NULL`` conjunctions (not ``dropna``) so that the checks on
    columns that are only renamed reach the Parquet scan as pushed filters.
    """
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required])


def drop_incomplete(df: DataFrame, required: Iterable[str] = schemas.REQUIRED_CASE_COLUMNS) -> DataFrame:
    """Keep only rows with a value in every required column.  This is the only row filter."""
    present = [c for c in required if c in df.columns]
    return df.filter(complete_case(present))


def prepare_cases(df: DataFrame) -> DataFrame:
    """Every cleaning step except the row filter: renames, dates, categories, age."""
    return (
        df.transform(rename_case_columns)
        .transform(parse_case_dates)
        .transform(normalize_categories)
        .transform(with_age_in_years)
    )


def clean_cases(df: DataFrame) -> DataFrame:
    """Raw case rows (extract or decoded messages) -> clean case rows."""
    return prepare_cases(df).transform(drop_incomplete)


def keep_complete_raw_cases(raw: DataFrame) -> DataFrame:
    """The raw rows, unchanged, that :func:`clean_cases` keeps.

    The row is kept when its report date parses and its department name, municipality
    name and age are present; the test is the one the cleaning applies.
    """
    keep = (
        parse_case_date(F.col("fecha_reporte_web")).isNotNull()
        & F.col("departamento_nom").isNotNull()
        & F.col("ciudad_municipio_nom").isNotNull()
        & age_in_years("edad", "unidad_medida").isNotNull()
    )
    return raw.filter(keep)


def with_report_month(df: DataFrame, date_col: str = "fecha_reporte") -> DataFrame:
    """Add integer ``anio`` and ``mes`` (1 to 12) of the report date; null stays null."""
    return df.withColumns({"anio": F.year(date_col), "mes": F.month(date_col)})


def clean_case_messages(decoded: DataFrame) -> DataFrame:
    """Apply the extract's cleaning rules to decoded case messages.

    The message layout has no codes or travel columns and already carries ``cod_etnia``
    and ``grupo_etnico``; the same steps apply to whatever is present.  Payloads that are
    not cases have no report date and are dropped by the completeness filter.
    """
    return clean_cases(decoded)
