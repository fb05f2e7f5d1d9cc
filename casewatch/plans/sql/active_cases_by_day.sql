-- People ill per department and day, from first symptoms up to the day before the case ended.
SELECT departamento, dia, count(*)::BIGINT AS active
FROM (
    SELECT departamento, unnest(generate_series(first_day::TIMESTAMP, least(coalesce(last_day - 1, final_day), final_day)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS dia
    FROM (
        SELECT departamento, recuperado, coalesce(fecha_inicio_sintomas, fecha_reporte) AS first_day,
            least(CASE WHEN fecha_muerte >= first_day THEN fecha_muerte END, CASE WHEN fecha_recuperado >= first_day THEN fecha_recuperado END) AS last_day,
            max(fecha_reporte) OVER () AS final_day
        FROM clean
    )
    WHERE last_day IS NOT NULL OR recuperado = 'Activo'
)
GROUP BY departamento, dia
