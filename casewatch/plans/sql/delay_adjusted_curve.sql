-- Reported cases of the 31 days up to each month's last report, over the share that can have arrived.
, reports AS (
    SELECT fecha_inicio_sintomas AS onset, fecha_reporte AS day, (fecha_reporte - fecha_inicio_sintomas)::INTEGER AS delay
    FROM clean
    WHERE fecha_reporte - fecha_inicio_sintomas BETWEEN 0 AND 30
),
ends AS (
    SELECT max(day) AS as_of FROM reports GROUP BY date_trunc('month', day)
),
shares AS (
    SELECT as_of, d, count(*) FILTER (delay = d) / count(*) AS share
    FROM ends, (SELECT unnest(range(1, 31))::INTEGER AS d), reports
    WHERE onset + d <= as_of AND delay <= d
    GROUP BY as_of, d
),
days AS (
    SELECT as_of, as_of - age AS onset, age, coalesce((SELECT product(1 - share) FROM shares WHERE shares.as_of = ends.as_of AND d > age), 1) AS arrived
    FROM ends, (SELECT unnest(range(31))::INTEGER AS age)
)
SELECT as_of, onset AS fecha_inicio_sintomas, count(day) FILTER (day <= as_of) AS reported,
    CASE WHEN arrived <> 0 THEN count(day) FILTER (day <= as_of) / arrived END AS expected, count(day) AS final_count
FROM days LEFT JOIN reports USING (onset)
GROUP BY as_of, onset, arrived
