-- Clean cases per ten-year age band; negative ages have no band.
SELECT CASE WHEN edad_anios < 0 THEN NULL WHEN edad_anios >= 90 THEN '90+' ELSE concat(floor(edad_anios / 10)::INTEGER * 10, '-', floor(edad_anios / 10)::INTEGER * 10 + 9) END AS age_band, count(*)::BIGINT AS count
FROM clean
GROUP BY age_band
