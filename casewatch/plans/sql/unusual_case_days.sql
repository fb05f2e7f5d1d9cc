-- Days on which the summed excess over a department's last four weeks passes five deviations.
, days AS (
    SELECT departamento, unnest(generate_series(min(fecha_reporte)::TIMESTAMP, max(fecha_reporte)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS fecha_reporte
    FROM clean
    GROUP BY departamento
),
counts AS (
    SELECT departamento, fecha_reporte, count(id) AS n
    FROM days LEFT JOIN (SELECT departamento, fecha_reporte, 1 AS id FROM clean) USING (departamento, fecha_reporte)
    GROUP BY departamento, fecha_reporte
),
judged AS (
    SELECT departamento, fecha_reporte, n,
        row_number() OVER past AS place,
        avg(n) OVER (past ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS expected,
        greatest(stddev_pop(n) OVER (past ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING), 1) AS spread
    FROM counts
    WINDOW past AS (PARTITION BY departamento ORDER BY fecha_reporte)
)
SELECT departamento, fecha_reporte, n AS count, expected, score
FROM (
    WITH RECURSIVE steps AS (
        SELECT departamento, 28::BIGINT AS place, NULL::DATE AS fecha_reporte, 0::BIGINT AS n, 0::DOUBLE AS expected, 0::DOUBLE AS score
        FROM (SELECT DISTINCT departamento FROM judged)
        UNION ALL
        SELECT j.departamento, j.place, j.fecha_reporte, j.n, j.expected,
            greatest(CASE WHEN s.score > 5.000001 THEN 0 ELSE s.score END + (j.n - j.expected) / j.spread - 0.5, 0)
        FROM steps AS s JOIN judged AS j ON j.departamento = s.departamento AND j.place = s.place + 1
    )
    SELECT * FROM steps
)
WHERE score > 5.000001
