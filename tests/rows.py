"""Small raw case tables built inside tests.  All values are made up for the tests."""

from __future__ import annotations

from casewatch import schemas

GOOD = {
    "fecha_reporte_web": "2021-03-04T00:00:00.000",
    "id_de_caso": "1",
    "fecha_de_notificaci_n": "2021-03-01T00:00:00.000",
    "departamento": "05",
    "departamento_nom": "SIERRA ALTA",
    "ciudad_municipio": "05001",
    "ciudad_municipio_nom": "LAUREL",
    "edad": 30,
    "unidad_medida": 1,
    "sexo": "F",
    "fuente_tipo_contagio": "Relacionado",
    "ubicacion": "Casa",
    "estado": "Leve",
    "recuperado": "Recuperado",
    "per_etn_": 6,
}


def case(**overrides):
    row = dict(GOOD)
    row.update(overrides)
    return row


def raw_cases(spark, rows):
    names = [f.name for f in schemas.RAW_CASE_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.RAW_CASE_SCHEMA)
