-- The clean case table; put in front of queries that read from clean.
WITH prepared AS (
    SELECT
        try_strptime(regexp_extract(fecha_reporte_web, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_reporte,
        id_de_caso,
        try_strptime(regexp_extract(fecha_de_notificaci_n, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_notificacion,
        departamento AS departamento_cod,
        departamento_nom AS departamento,
        ciudad_municipio,
        ciudad_municipio_nom AS municipio,
        CASE WHEN upper(sexo) IN ('F', 'FEMENINO') THEN 'F' WHEN upper(sexo) IN ('M', 'MASCULINO') THEN 'M' ELSE 'Desconocido' END AS sexo,
        CASE upper(fuente_tipo_contagio) WHEN 'RELACIONADO' THEN 'Relacionado' WHEN 'IMPORTADO' THEN 'Importado' WHEN 'EN ESTUDIO' THEN 'En Estudio' ELSE 'Desconocido' END AS tipo_contagio,
        CASE upper(ubicacion) WHEN 'CASA' THEN 'Casa' WHEN 'HOSPITAL' THEN 'Hospital' WHEN 'HOSPITAL UCI' THEN 'UCI' WHEN 'FALLECIDO' THEN 'Fallecido' ELSE 'N/A' END AS ubicacion,
        CASE upper(estado) WHEN 'LEVE' THEN 'Leve' WHEN 'GRAVE' THEN 'Grave' WHEN 'MODERADO' THEN 'Moderado' WHEN 'FALLECIDO' THEN 'Fallecido' ELSE 'N/A' END AS estado,
        pais_viajo_1_cod,
        pais_viajo_1_nom,
        CASE upper(recuperado) WHEN 'ACTIVO' THEN 'Activo' WHEN 'FALLECIDO' THEN 'Fallecido' WHEN 'RECUPERADO' THEN 'Recuperado' ELSE 'N/A' END AS recuperado,
        try_strptime(regexp_extract(fecha_inicio_sintomas, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_inicio_sintomas,
        try_strptime(regexp_extract(fecha_muerte, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_muerte,
        try_strptime(regexp_extract(fecha_diagnostico, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_diagnostico,
        try_strptime(regexp_extract(fecha_recuperado, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_recuperado,
        tipo_recuperacion,
        per_etn_ AS cod_etnia,
        nom_grupo_ AS grupo_etnico,
        CASE WHEN unidad_medida = 2 THEN edad::DOUBLE / 12 WHEN unidad_medida = 3 THEN edad::DOUBLE / 365 ELSE edad::DOUBLE END AS edad_anios
    FROM case_records
),
clean AS (
    SELECT * FROM prepared
    WHERE fecha_reporte IS NOT NULL AND departamento IS NOT NULL
      AND municipio IS NOT NULL AND edad_anios IS NOT NULL
)
