"""DataFrame operators between topic records and case rows.

They take any frame with a binary ``value`` column, so the same code decodes a live
broker stream, an archived topic read as files, or a batch table of records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewatch import schemas
from casewatch.functions.payloads import case_payload, parse_case_json

# Raw extract columns that feed a message key of another name.
_MESSAGE_SOURCES = {"cod_etnia": "per_etn_", "grupo_etnico": "nom_grupo_"}


def payload_text(records: DataFrame) -> DataFrame:
    """The payload bytes read as UTF-8 text; key, topic, partition, offset and time go."""
    return records.select(F.col("value").cast("string").alias("value"))


def decode_cases(records: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Topic records (or payload text) -> one flat row per record with the 19 fields.

    No record is dropped: a payload that is not a case object gives a row of nulls, and a
    redelivered payload gives a repeated row.  Values are kept as sent.

    ``fields`` keeps only some of the message fields (in message order).  Parsing JSON is
    the main cost of a message stream, and a query that needs a few fields then parses
    only those, even where the optimizer would keep the whole parsed struct.
    """
    schema = schemas.MESSAGE_SCHEMA
    if fields is not None:
        unknown = set(fields) - set(schema.fieldNames())
        if unknown:
            raise ValueError(f"not message fields: {sorted(unknown)}")
        schema = T.StructType([f for f in schema.fields if f.name in set(fields)])
    text = records if dict(records.dtypes).get("value") == "string" else payload_text(records)
    return text.select(parse_case_json(F.col("value"), schema).alias("case")).select(
        *[F.col("case").getField(f.name).alias(f.name) for f in schema.fields]
    )


def _message_time(value: Column, kind: str) -> Column:
    """A date or timestamp as message text, in UTC whatever the session's time zone."""
    if kind == "timestamp":
        value = F.convert_timezone(F.current_timezone(), F.lit("UTC"), value.cast("timestamp_ntz"))
    # date_format would move times that the session's zone skips; the CSV writer knows no zone
    text = F.to_csv(F.struct(value.cast("timestamp_ntz")), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"})
    return F.when(value.isNotNull(), text)


def encode_cases(cases: DataFrame) -> DataFrame:
    """One JSON payload (``value`` string) per case row, with explicit nulls.

    Keys follow the message layout; ``cod_etnia`` and ``grupo_etnico`` are taken from the
    extract's ``per_etn_`` and ``nom_grupo_`` when the input uses the extract's layout.
    Codes and travel columns are not sent.  Integers stay JSON numbers.  Dates and timestamps
    are written as ``yyyy-MM-ddTHH:mm:ss.SSS`` in UTC; text is sent as it is.
    """
    types = dict(cases.dtypes)
    fields = []
    for f in schemas.MESSAGE_SCHEMA.fields:
        source = f.name if f.name in cases.columns else _MESSAGE_SOURCES.get(f.name, f.name)
        value = F.col(source)
        if types[source] in ("date", "timestamp", "timestamp_ntz"):
            value = _message_time(value, types[source])
        fields.append(value.cast(f.dataType).alias(f.name))
    return cases.select(case_payload(*fields).alias("value"))


def topic_records(payloads: DataFrame) -> DataFrame:
    """Keyless records ready for a topic sink: a null ``key`` and the payload as bytes."""
    return payloads.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )
