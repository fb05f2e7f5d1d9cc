-- Report date with its calendar year and month.
WITH dated AS (
    SELECT id_de_caso, try_strptime(regexp_extract(fecha_reporte_web, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE AS fecha_reporte FROM case_records
)
SELECT id_de_caso, fecha_reporte, year(fecha_reporte)::INTEGER AS anio, month(fecha_reporte)::INTEGER AS mes
FROM dated
