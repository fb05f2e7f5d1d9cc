"""Column functions that map free-typed category text to canonical values.

The raw value is upper-cased and compared exactly with the listed forms: no trimming and
no accent folding, so ``' Leve'`` and ``'casa '`` are not recognised.  Anything unlisted,
null included, takes the default, so the result is never null.  Each function uses the
published lists unless ``values`` and ``default`` say otherwise, so a caller can also
recognise forms such as ``UCI`` or ``Comunitaria``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from casewatch import schemas
from casewatch.functions._columns import ColumnOrName, as_column


def map_category(col: ColumnOrName, values: Mapping[str, str], default: str) -> Column:
    """Map ``upper(col)`` through ``values``; anything else becomes ``default``.

    Built as one CASE expression so it stays inside whole-stage code generation; the
    shared ``upper`` is evaluated once per row by subexpression elimination.
    """
    upper = F.upper(as_column(col))
    expr = None
    for raw, canonical in values.items():
        expr = (F.when if expr is None else expr.when)(upper == F.lit(raw), F.lit(canonical))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def normalize_sex(
    col: ColumnOrName = "sexo",
    values: Mapping[str, str] = schemas.SEX_VALUES,
    default: str = schemas.SEX_DEFAULT,
) -> Column:
    """F, M or Desconocido."""
    return map_category(col, values, default)


def normalize_severity(
    col: ColumnOrName = "estado",
    values: Mapping[str, str] = schemas.SEVERITY_VALUES,
    default: str = schemas.SEVERITY_DEFAULT,
) -> Column:
    """Leve, Moderado, Grave, Fallecido or N/A."""
    return map_category(col, values, default)


def normalize_outcome(
    col: ColumnOrName = "recuperado",
    values: Mapping[str, str] = schemas.OUTCOME_VALUES,
    default: str = schemas.OUTCOME_DEFAULT,
) -> Column:
    """Activo, Fallecido, Recuperado or N/A."""
    return map_category(col, values, default)


def normalize_contagion(
    col: ColumnOrName = "tipo_contagio",
    values: Mapping[str, str] = schemas.CONTAGION_VALUES,
    default: str = schemas.CONTAGION_DEFAULT,
) -> Column:
    """Relacionado, Importado, En Estudio or Desconocido."""
    return map_category(col, values, default)


def normalize_location(
    col: ColumnOrName = "ubicacion",
    values: Mapping[str, str] = schemas.LOCATION_VALUES,
    default: str = schemas.LOCATION_DEFAULT,
) -> Column:
    """Casa, Hospital, UCI, Fallecido or N/A."""
    return map_category(col, values, default)
