-- Cases, deaths and their ratio per age band and sex.
SELECT CASE WHEN edad_anios < 0 THEN NULL WHEN edad_anios >= 90 THEN '90+' ELSE concat(floor(edad_anios / 10)::INTEGER * 10, '-', floor(edad_anios / 10)::INTEGER * 10 + 9) END AS age_band, sexo, count(*)::BIGINT AS cases,
    count(*) FILTER (recuperado = 'Fallecido')::BIGINT AS deaths, deaths / cases AS fatality
FROM clean
GROUP BY age_band, sexo
