-- The six case dates read from their date-time text; null when the text is not a valid date-time.
SELECT
    id_de_caso,
    try_strptime(regexp_extract(fecha_reporte_web, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_reporte,
    try_strptime(regexp_extract(fecha_de_notificaci_n, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_notificacion,
    try_strptime(regexp_extract(fecha_inicio_sintomas, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_inicio_sintomas,
    try_strptime(regexp_extract(fecha_muerte, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_muerte,
    try_strptime(regexp_extract(fecha_diagnostico, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_diagnostico,
    try_strptime(regexp_extract(fecha_recuperado, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_recuperado
FROM case_records
