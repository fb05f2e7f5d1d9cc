-- Shares still ill and dead by days since first symptoms; open cases are at risk until the last report.
, cases AS (
    SELECT fecha_muerte, recuperado, fecha_inicio_sintomas AS first_day,
        CASE WHEN edad_anios < 0 THEN NULL WHEN edad_anios >= 90 THEN '90+' ELSE concat(floor(edad_anios / 10)::INTEGER * 10, '-', floor(edad_anios / 10)::INTEGER * 10 + 9) END AS age_band,
        least(CASE WHEN fecha_muerte >= first_day THEN fecha_muerte END, CASE WHEN fecha_recuperado >= first_day THEN fecha_recuperado END) AS last_day,
        (SELECT max(fecha_reporte) FROM clean) AS final_day
    FROM clean
    WHERE fecha_inicio_sintomas IS NOT NULL
),
lengths AS (
    SELECT age_band, (coalesce(last_day, final_day) - first_day)::INTEGER AS dias, count(*) AS n,
        count(*) FILTER (last_day IS NOT NULL AND last_day IS DISTINCT FROM fecha_muerte) AS recovered,
        count(*) FILTER (last_day = fecha_muerte) AS died
    FROM cases
    WHERE last_day IS NOT NULL OR recuperado = 'Activo'
    GROUP BY ALL
),
shares AS (
    SELECT *, product(1 - (recovered + died) / at_risk) OVER (PARTITION BY age_band ORDER BY dias) AS still_ill
    FROM (SELECT *, sum(n) OVER (PARTITION BY age_band ORDER BY dias DESC) AS at_risk FROM lengths)
    WHERE recovered + died > 0
),
dying AS (
    SELECT *, lag(still_ill, 1, 1) OVER (PARTITION BY age_band ORDER BY dias) * died / at_risk AS share FROM shares
)
SELECT age_band, dias, at_risk::BIGINT AS at_risk, recovered, died, still_ill, sum(share) OVER (PARTITION BY age_band ORDER BY dias) AS died_share
FROM dying
