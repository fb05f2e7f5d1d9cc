"""Age of a case expressed in years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.functions._columns import ColumnOrName, as_column


def age_in_years(age: ColumnOrName = "edad", unit: ColumnOrName = "unidad_medida") -> Column:
    """``age`` converted to years as a double.

    Unit 2 is months and 3 is days; every other unit, 0, 9 and null included, is taken as
    years.  No rounding and no range check; a null age stays null.
    """
    years = as_column(age).cast("double")
    unit = as_column(unit)
    return (
        F.when(unit == 2, years / schemas.MONTHS_PER_YEAR)
        .when(unit == 3, years / schemas.DAYS_PER_YEAR)
        .otherwise(years)
    )
