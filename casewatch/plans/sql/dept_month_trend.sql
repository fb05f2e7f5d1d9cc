-- Clean cases per department and calendar month.
SELECT departamento, year(fecha_reporte)::INTEGER AS anio, month(fecha_reporte)::INTEGER AS mes, count(*)::BIGINT AS count
FROM clean
GROUP BY ALL
