-- Cases per day without gaps, their mean over seven days, and the running total.
SELECT day::DATE AS fecha_reporte, count(fecha_reporte)::BIGINT AS count,
    avg(count(fecha_reporte)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7_days,
    sum(count(fecha_reporte)) OVER (ORDER BY day)::BIGINT AS total
FROM (SELECT unnest(generate_series(min(fecha_reporte), max(fecha_reporte), INTERVAL 1 DAY)) AS day FROM clean)
LEFT JOIN clean ON fecha_reporte = day::DATE
GROUP BY day
ORDER BY day
