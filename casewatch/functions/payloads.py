"""Column functions that decode and encode case message payloads (UTF-8 JSON)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch import schemas
from casewatch.functions._columns import ColumnOrName, as_column


def parse_case_json(col: ColumnOrName = "value", schema: T.StructType = schemas.MESSAGE_SCHEMA) -> Column:
    """Parse JSON text against the 19-field message schema (or part of it), permissively.

    Missing keys become null, unknown keys are ignored and a value of the wrong type
    (a quoted or fractional ``edad``) nulls only that field.  Text that is not a JSON
    object gives a struct whose fields are all null.
    """
    return F.from_json(as_column(col), schema)


def case_payload(*fields: Column) -> Column:
    """One JSON object holding ``fields`` in order, writing nulls as ``null``."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
