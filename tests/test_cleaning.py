import datetime as dt

from rows import case, raw_cases

from casewatch import schemas
from casewatch.operators import (
    clean_case_messages,
    clean_cases,
    cleaning_audit,
    decode_cases,
    keep_complete_raw_cases,
    rename_case_columns,
)


def test_rename_keeps_order_types_and_values(spark):
    raw = raw_cases(spark, [case()])
    renamed = rename_case_columns(raw)
    assert len(set(renamed.columns)) == 23
    assert renamed.columns[:7] == [
        "fecha_reporte", "id_de_caso", "fecha_notificacion", "departamento_cod",
        "departamento", "ciudad_municipio", "municipio",
    ]
    assert renamed.columns[-2:] == ["cod_etnia", "grupo_etnico"]
    assert [t for _, t in renamed.dtypes] == [t for _, t in raw.dtypes]
    assert tuple(renamed.first()) == tuple(raw.first())


def test_clean_layout(spark):
    clean = clean_cases(raw_cases(spark, [case()]))
    assert tuple(clean.columns) == schemas.CLEAN_CASE_COLUMNS
    types = dict(clean.dtypes)
    assert types["edad_anios"] == "double" and types["fecha_reporte"] == "date" and types["cod_etnia"] == "int"
    row = clean.first()
    assert row.fecha_reporte == dt.date(2021, 3, 4) and row.departamento_cod == "05" and row.departamento == "SIERRA ALTA"


def test_which_rows_are_dropped(spark):
    rows = [
        case(id_de_caso="keep-null-sex", sexo=None),
        case(id_de_caso="keep-bad-death", fecha_muerte="SIN DATO"),
        case(id_de_caso="dup"),
        case(id_de_caso="dup"),
        case(id_de_caso="keep-space-name", departamento_nom=" "),
        case(id_de_caso="keep-unit-9", unidad_medida=9),
        case(id_de_caso="drop-bad-report", fecha_reporte_web="2021-03-04 00:00:00"),
        case(id_de_caso="drop-null-report", fecha_reporte_web=None),
        case(id_de_caso="drop-null-dept", departamento_nom=None),
        case(id_de_caso="drop-null-muni", ciudad_municipio_nom=None),
        case(id_de_caso="drop-null-age", edad=None),
    ]
    raw = raw_cases(spark, rows)
    kept = sorted(r.id_de_caso for r in clean_cases(raw).collect())
    assert kept == ["dup", "dup", "keep-bad-death", "keep-null-sex", "keep-space-name", "keep-unit-9"]
    assert sorted(r.id_de_caso for r in keep_complete_raw_cases(raw).collect()) == kept
    audit = cleaning_audit(raw).first()
    assert (audit.rows_in, audit.rows_dropped, audit.rows_out) == (11, 5, 6)
    null_sex = clean_cases(raw).filter("id_de_caso = 'keep-null-sex'").first()
    assert null_sex.sexo == "Desconocido"


def test_names_are_not_normalised(spark):
    rows = [case(departamento_nom=n) for n in ["BAHÍA HONDA", "Bahía Honda", "BAHÍA HONDA ", "BAHÍA HONDA"]]
    names = {r.departamento for r in clean_cases(raw_cases(spark, rows)).collect()}
    assert len(names) == 4


def test_empty_table(spark):
    raw = raw_cases(spark, [])
    assert clean_cases(raw).count() == 0
    audit = cleaning_audit(raw).first()
    assert (audit.rows_in, audit.rows_dropped, audit.rows_out) == (0, 0, 0)


def test_clean_case_messages_layout(spark):
    # Made-up message payloads for the test.
    payloads = [
        '{"fecha_reporte_web": "2024-02-05T08:15:30.250", "id_de_caso": "a", "departamento_nom": "X", '
        '"ciudad_municipio_nom": "Y", "edad": 5, "unidad_medida": 2, "fuente_tipo_contagio": "Comunitaria", '
        '"ubicacion": "UCI", "cod_etnia": 3}',
        "not a case",
    ]
    decoded = decode_cases(spark.createDataFrame([(p,) for p in payloads], "value string"))
    clean = clean_case_messages(decoded)
    assert clean.columns == [
        "fecha_reporte", "id_de_caso", "fecha_notificacion", "departamento", "municipio", "sexo",
        "tipo_contagio", "ubicacion", "estado", "recuperado", "fecha_inicio_sintomas", "fecha_diagnostico",
        "fecha_muerte", "fecha_recuperado", "tipo_recuperacion", "cod_etnia", "grupo_etnico", "edad_anios",
    ]
    rows = clean.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.tipo_contagio, r.ubicacion, r.sexo, r.edad_anios, r.cod_etnia) == ("Desconocido", "N/A", "Desconocido", 5 / 12, 3)
