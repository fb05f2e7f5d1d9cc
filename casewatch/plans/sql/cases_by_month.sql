-- Clean cases per month of the report date.
SELECT year(fecha_reporte)::INTEGER AS anio, month(fecha_reporte)::INTEGER AS mes, count(*)::BIGINT AS count
FROM clean
GROUP BY 1, 2
ORDER BY anio, mes
