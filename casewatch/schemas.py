"""Schemas, column names and category lists of the case data.

Everything here is data: the layouts the jobs read and write, and the mapping tables
that the cleaning step applies.  Column names and category values are Spanish because
they are the names and values the published case extract uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 columns of the published case extract, in file order.  CSV files bind to them
# by position, so the order matters as much as the names.
RAW_CASE_SCHEMA = T.StructType(
    [
        T.StructField("fecha_reporte_web", T.StringType(), True),
        T.StructField("id_de_caso", T.StringType(), True),
        T.StructField("fecha_de_notificaci_n", T.StringType(), True),
        T.StructField("departamento", T.StringType(), True),
        T.StructField("departamento_nom", T.StringType(), True),
        T.StructField("ciudad_municipio", T.StringType(), True),
        T.StructField("ciudad_municipio_nom", T.StringType(), True),
        T.StructField("edad", T.IntegerType(), True),
        T.StructField("unidad_medida", T.IntegerType(), True),
        T.StructField("sexo", T.StringType(), True),
        T.StructField("fuente_tipo_contagio", T.StringType(), True),
        T.StructField("ubicacion", T.StringType(), True),
        T.StructField("estado", T.StringType(), True),
        T.StructField("pais_viajo_1_cod", T.StringType(), True),
        T.StructField("pais_viajo_1_nom", T.StringType(), True),
        T.StructField("recuperado", T.StringType(), True),
        T.StructField("fecha_inicio_sintomas", T.StringType(), True),
        T.StructField("fecha_muerte", T.StringType(), True),
        T.StructField("fecha_diagnostico", T.StringType(), True),
        T.StructField("fecha_recuperado", T.StringType(), True),
        T.StructField("tipo_recuperacion", T.StringType(), True),
        T.StructField("per_etn_", T.IntegerType(), True),
        T.StructField("nom_grupo_", T.StringType(), True),
    ]
)

# The 19 keys of one case message on the topic, in the order they are decoded.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("fecha_reporte_web", T.StringType(), True),
        T.StructField("id_de_caso", T.StringType(), True),
        T.StructField("fecha_de_notificaci_n", T.StringType(), True),
        T.StructField("departamento_nom", T.StringType(), True),
        T.StructField("ciudad_municipio_nom", T.StringType(), True),
        T.StructField("edad", T.IntegerType(), True),
        T.StructField("unidad_medida", T.IntegerType(), True),
        T.StructField("sexo", T.StringType(), True),
        T.StructField("fuente_tipo_contagio", T.StringType(), True),
        T.StructField("ubicacion", T.StringType(), True),
        T.StructField("estado", T.StringType(), True),
        T.StructField("recuperado", T.StringType(), True),
        T.StructField("fecha_inicio_sintomas", T.StringType(), True),
        T.StructField("fecha_diagnostico", T.StringType(), True),
        T.StructField("fecha_muerte", T.StringType(), True),
        T.StructField("fecha_recuperado", T.StringType(), True),
        T.StructField("tipo_recuperacion", T.StringType(), True),
        T.StructField("cod_etnia", T.IntegerType(), True),
        T.StructField("grupo_etnico", T.StringType(), True),
    ]
)

# A record as a message broker source delivers it (the Kafka source layout).  Archived
# topic records stored as files use the same layout.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Raw name -> clean name.  The code column `departamento` moves aside first so that the
# department name can take its place without two columns sharing one name.
CASE_RENAMES = {
    "departamento": "departamento_cod",
    "fecha_reporte_web": "fecha_reporte",
    "fecha_de_notificaci_n": "fecha_notificacion",
    "departamento_nom": "departamento",
    "ciudad_municipio_nom": "municipio",
    "fuente_tipo_contagio": "tipo_contagio",
    "per_etn_": "cod_etnia",
    "nom_grupo_": "grupo_etnico",
}

# Date-time text columns (clean names) that become dates.
CASE_DATE_COLUMNS = (
    "fecha_reporte",
    "fecha_notificacion",
    "fecha_inicio_sintomas",
    "fecha_muerte",
    "fecha_diagnostico",
    "fecha_recuperado",
)

# A clean case needs all of these; sexo is listed for completeness but is never null
# after normalisation.
REQUIRED_CASE_COLUMNS = ("fecha_reporte", "departamento", "municipio", "edad_anios", "sexo")

# Category lists applied by the cleaning step: upper-cased raw value -> canonical value,
# plus the value that anything else (null included) takes.
SEX_VALUES = {"F": "F", "FEMENINO": "F", "M": "M", "MASCULINO": "M"}
SEX_DEFAULT = "Desconocido"

SEVERITY_VALUES = {"LEVE": "Leve", "GRAVE": "Grave", "MODERADO": "Moderado", "FALLECIDO": "Fallecido"}
SEVERITY_DEFAULT = "N/A"

OUTCOME_VALUES = {"ACTIVO": "Activo", "FALLECIDO": "Fallecido", "RECUPERADO": "Recuperado"}
OUTCOME_DEFAULT = "N/A"

CONTAGION_VALUES = {"RELACIONADO": "Relacionado", "IMPORTADO": "Importado", "EN ESTUDIO": "En Estudio"}
CONTAGION_DEFAULT = "Desconocido"

LOCATION_VALUES = {"CASA": "Casa", "HOSPITAL": "Hospital", "HOSPITAL UCI": "UCI", "FALLECIDO": "Fallecido"}
LOCATION_DEFAULT = "N/A"

# Age units: 1 years, 2 months, 3 days.  Any other unit counts as years.
MONTHS_PER_YEAR = 12
DAYS_PER_YEAR = 365

# Column order of the clean case table built from the extract.
CLEAN_CASE_COLUMNS = (
    "fecha_reporte",
    "id_de_caso",
    "fecha_notificacion",
    "departamento_cod",
    "departamento",
    "ciudad_municipio",
    "municipio",
    "sexo",
    "tipo_contagio",
    "ubicacion",
    "estado",
    "pais_viajo_1_cod",
    "pais_viajo_1_nom",
    "recuperado",
    "fecha_inicio_sintomas",
    "fecha_muerte",
    "fecha_diagnostico",
    "fecha_recuperado",
    "tipo_recuperacion",
    "cod_etnia",
    "grupo_etnico",
    "edad_anios",
)

# The five count reports the batch job saves as CSV.
COUNT_REPORTS = ("cases_by_dept", "cases_by_sex", "cases_by_status", "cases_by_contagion", "cases_by_month")

# The topic the case messages travel on, those that the relay publishes to, and how many
# departments the top list keeps.
CASE_TOPIC = "casos-nuevos"
CLEAN_TOPIC = "casos-limpios"
REJECTED_TOPIC = "casos-rechazados"
TOP_DEPARTMENTS = 15
