-- Missing and unreadable values per column of the extract.
WITH cells AS (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, chr(0)) FROM case_records)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, count(*) FILTER (cell = chr(0))::BIGINT AS missing,
    count(*) FILTER (cell <> chr(0) AND CASE
        WHEN column_name IN ('fecha_reporte_web', 'fecha_de_notificaci_n', 'fecha_inicio_sintomas', 'fecha_muerte', 'fecha_diagnostico', 'fecha_recuperado')
            THEN try_strptime(regexp_extract(cell, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S') IS NULL
        WHEN column_name = 'sexo' THEN upper(cell) NOT IN ('F', 'FEMENINO', 'M', 'MASCULINO')
        WHEN column_name = 'fuente_tipo_contagio' THEN upper(cell) NOT IN ('RELACIONADO', 'IMPORTADO', 'EN ESTUDIO')
        WHEN column_name = 'ubicacion' THEN upper(cell) NOT IN ('CASA', 'HOSPITAL', 'HOSPITAL UCI', 'FALLECIDO')
        WHEN column_name = 'estado' THEN upper(cell) NOT IN ('LEVE', 'MODERADO', 'GRAVE', 'FALLECIDO')
        WHEN column_name = 'recuperado' THEN upper(cell) NOT IN ('ACTIVO', 'FALLECIDO', 'RECUPERADO')
        ELSE false END)::BIGINT AS unreadable
FROM cells
GROUP BY column_name
