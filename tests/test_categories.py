import pytest
from pyspark.sql import functions as F

from casewatch.functions import (
    normalize_contagion,
    normalize_location,
    normalize_outcome,
    normalize_severity,
    normalize_sex,
)

CASES = [
    (normalize_sex, [("f", "F"), ("Femenino", "F"), ("FEMENINO", "F"), ("masculino", "M"), ("M", "M"),
                     ("X", "Desconocido"), (None, "Desconocido"), (" F", "Desconocido"), ("Indeterminado", "Desconocido"), ("", "Desconocido")]),
    (normalize_severity, [("LEVE", "Leve"), ("leve", "Leve"), (" Leve", "N/A"), ("leve ", "N/A"), (None, "N/A"),
                          ("moderado", "Moderado"), ("Grave", "Grave"), ("fallecido", "Fallecido"), ("Asintomático", "N/A")]),
    (normalize_outcome, [("fallecido", "Fallecido"), ("N/A", "N/A"), (None, "N/A"), ("Recuperado", "Recuperado"),
                         ("RECUPERADO", "Recuperado"), ("activo", "Activo"), ("Activo ", "N/A")]),
    (normalize_contagion, [("En estudio", "En Estudio"), ("Comunitaria", "Desconocido"), (None, "Desconocido"),
                           ("importado", "Importado"), ("RELACIONADO", "Relacionado"), ("En  estudio", "Desconocido")]),
    (normalize_location, [("Hospital UCI", "UCI"), ("Hospital Uci", "UCI"), ("UCI", "N/A"), (None, "N/A"), ("casa ", "N/A"),
                          ("CASA", "Casa"), ("hospital", "Hospital"), ("Fallecido", "Fallecido")]),
]


@pytest.mark.parametrize("rule,pairs", CASES, ids=[c[0].__name__ for c in CASES])
def test_category_mapping(spark, rule, pairs):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(pairs)], "i int, raw string")
    got = {r.i: r.out for r in df.select("i", rule(F.col("raw")).alias("out")).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(pairs)}


def test_mapping_is_never_null_and_stays_in_codegen(spark):
    df = spark.createDataFrame([(None,), ("x",)], "s string")
    out = df.select(normalize_sex("s").alias("s"))
    assert [r.s for r in out.collect()] == ["Desconocido", "Desconocido"]
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_lists_can_be_extended(spark):
    from casewatch import schemas

    df = spark.createDataFrame([("UCI",), ("Hospital UCI",), ("casa",)], "s string")
    values = dict(schemas.LOCATION_VALUES, UCI="UCI")
    got = [r.out for r in df.select(normalize_location("s", values).alias("out")).collect()]
    assert got == ["UCI", "UCI", "Casa"]
