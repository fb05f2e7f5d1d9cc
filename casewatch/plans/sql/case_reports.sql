-- The report suite of the clean case table, stacked.
SELECT 'total' AS report, NULL::VARCHAR AS group_1, NULL::VARCHAR AS group_2, count(*)::DOUBLE AS value FROM clean
UNION ALL
SELECT 'mean_age', NULL, NULL, sum(round(edad_anios * 4380)::BIGINT)::DOUBLE / (count(edad_anios) * 4380.0) FROM clean
UNION ALL
SELECT * FROM (
    SELECT 'cases_by_dept', departamento, NULL, count(*)::DOUBLE AS n FROM clean
    GROUP BY departamento ORDER BY n DESC, departamento ASC LIMIT 15
)
UNION ALL
SELECT 'cases_by_sex', sexo, NULL, count(*)::DOUBLE FROM clean GROUP BY sexo
UNION ALL
SELECT 'cases_by_status', recuperado, NULL, count(*)::DOUBLE FROM clean GROUP BY recuperado
UNION ALL
SELECT 'cases_by_contagion', tipo_contagio, NULL, count(*)::DOUBLE FROM clean GROUP BY tipo_contagio
UNION ALL
SELECT 'cases_by_month', year(fecha_reporte)::INTEGER::VARCHAR, month(fecha_reporte)::INTEGER::VARCHAR, count(*)::DOUBLE
FROM clean GROUP BY 2, 3
