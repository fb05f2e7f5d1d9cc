-- Decoded case messages cleaned like the case extract.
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
),
message_prepared AS (
    SELECT
        try_strptime(regexp_extract(fecha_reporte_web, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_reporte,
        id_de_caso,
        try_strptime(regexp_extract(fecha_de_notificaci_n, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_notificacion,
        departamento_nom AS departamento,
        ciudad_municipio_nom AS municipio,
        CASE WHEN upper(sexo) IN ('F', 'FEMENINO') THEN 'F' WHEN upper(sexo) IN ('M', 'MASCULINO') THEN 'M' ELSE 'Desconocido' END AS sexo,
        CASE upper(fuente_tipo_contagio) WHEN 'RELACIONADO' THEN 'Relacionado' WHEN 'IMPORTADO' THEN 'Importado' WHEN 'EN ESTUDIO' THEN 'En Estudio' ELSE 'Desconocido' END AS tipo_contagio,
        CASE upper(ubicacion) WHEN 'CASA' THEN 'Casa' WHEN 'HOSPITAL' THEN 'Hospital' WHEN 'HOSPITAL UCI' THEN 'UCI' WHEN 'FALLECIDO' THEN 'Fallecido' ELSE 'N/A' END AS ubicacion,
        CASE upper(estado) WHEN 'LEVE' THEN 'Leve' WHEN 'GRAVE' THEN 'Grave' WHEN 'MODERADO' THEN 'Moderado' WHEN 'FALLECIDO' THEN 'Fallecido' ELSE 'N/A' END AS estado,
        CASE upper(recuperado) WHEN 'ACTIVO' THEN 'Activo' WHEN 'FALLECIDO' THEN 'Fallecido' WHEN 'RECUPERADO' THEN 'Recuperado' ELSE 'N/A' END AS recuperado,
        try_strptime(regexp_extract(fecha_inicio_sintomas, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_inicio_sintomas,
        try_strptime(regexp_extract(fecha_diagnostico, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_diagnostico,
        try_strptime(regexp_extract(fecha_muerte, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_muerte,
        try_strptime(regexp_extract(fecha_recuperado, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_recuperado,
        tipo_recuperacion,
        cod_etnia,
        grupo_etnico,
        CASE WHEN unidad_medida = 2 THEN edad::DOUBLE / 12 WHEN unidad_medida = 3 THEN edad::DOUBLE / 365 ELSE edad::DOUBLE END AS edad_anios
    FROM decoded
),
clean AS (
    SELECT * FROM message_prepared
    WHERE fecha_reporte IS NOT NULL AND departamento IS NOT NULL
      AND municipio IS NOT NULL AND edad_anios IS NOT NULL
)
SELECT * FROM clean
