-- Message payloads decoded into the 19 case fields; anything but a JSON object gives nulls, and a number of the wrong form gives null.
WITH payloads AS (
    SELECT try(decode(value)) AS s FROM case_messages
),
objects AS (
    SELECT CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT' THEN s::JSON END AS j
    FROM payloads
),
decoded AS (
    SELECT
        json_extract_string(j, '$.fecha_reporte_web') AS fecha_reporte_web,
        json_extract_string(j, '$.id_de_caso') AS id_de_caso,
        json_extract_string(j, '$.fecha_de_notificaci_n') AS fecha_de_notificaci_n,
        json_extract_string(j, '$.departamento_nom') AS departamento_nom,
        json_extract_string(j, '$.ciudad_municipio_nom') AS ciudad_municipio_nom,
        CASE WHEN json_type(j, '$.edad') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.edad')::VARCHAR AS INTEGER) END AS edad,
        CASE WHEN json_type(j, '$.unidad_medida') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.unidad_medida')::VARCHAR AS INTEGER) END AS unidad_medida,
        json_extract_string(j, '$.sexo') AS sexo,
        json_extract_string(j, '$.fuente_tipo_contagio') AS fuente_tipo_contagio,
        json_extract_string(j, '$.ubicacion') AS ubicacion,
        json_extract_string(j, '$.estado') AS estado,
        json_extract_string(j, '$.recuperado') AS recuperado,
        json_extract_string(j, '$.fecha_inicio_sintomas') AS fecha_inicio_sintomas,
        json_extract_string(j, '$.fecha_diagnostico') AS fecha_diagnostico,
        json_extract_string(j, '$.fecha_muerte') AS fecha_muerte,
        json_extract_string(j, '$.fecha_recuperado') AS fecha_recuperado,
        json_extract_string(j, '$.tipo_recuperacion') AS tipo_recuperacion,
        CASE WHEN json_type(j, '$.cod_etnia') IN ('UBIGINT', 'BIGINT') THEN try_cast(json_extract(j, '$.cod_etnia')::VARCHAR AS INTEGER) END AS cod_etnia,
        json_extract_string(j, '$.grupo_etnico') AS grupo_etnico
    FROM objects
)
SELECT * FROM decoded
