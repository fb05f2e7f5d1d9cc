-- Exact median and 90th percentile of the days from first symptoms to report, per month.
SELECT year(fecha_reporte)::INTEGER AS anio, month(fecha_reporte)::INTEGER AS mes, count(*)::BIGINT AS cases,
    quantile_disc(fecha_reporte - fecha_inicio_sintomas, 0.5)::INTEGER AS median_days,
    quantile_disc(fecha_reporte - fecha_inicio_sintomas, 0.9)::INTEGER AS p90_days
FROM clean
WHERE fecha_inicio_sintomas IS NOT NULL
GROUP BY anio, mes
