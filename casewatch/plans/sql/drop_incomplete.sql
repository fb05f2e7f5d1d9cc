-- Raw rows with a valid report date, department name, municipality name and age.
SELECT *
FROM case_records
WHERE try_strptime(regexp_extract(fecha_reporte_web, '^(\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2})\.\d', 1), '%Y-%m-%dT%H:%M:%S')::DATE IS NOT NULL
  AND departamento_nom IS NOT NULL AND ciudad_municipio_nom IS NOT NULL AND edad IS NOT NULL
