-- Cases of seven days over the infection pressure that earlier cases put on the same days.
, counts AS (
    SELECT departamento, fecha_reporte AS day, count(*) AS n FROM clean GROUP BY departamento, day
),
weights AS (
    SELECT unnest([0.05, 0.12, 0.17, 0.18, 0.15, 0.12, 0.09, 0.06, 0.04, 0.02])::DOUBLE AS weight, unnest(range(1, 11))::INTEGER AS days_after
),
effects AS (
    SELECT departamento, day, n AS cases, 0::DOUBLE AS pressure FROM counts
    UNION ALL
    SELECT departamento, day + days_after, 0, n * weight FROM counts, weights
)
SELECT departamento, (day + shift)::DATE AS fecha_reporte, sum(cases)::BIGINT AS cases_7_days, sum(cases) / sum(pressure) AS reproduction
FROM effects, (SELECT unnest(range(7))::INTEGER AS shift)
WHERE day + shift <= (SELECT max(fecha_reporte) FROM clean)
GROUP BY ALL
HAVING sum(pressure) > 0
