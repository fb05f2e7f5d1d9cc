-- Clean cases per place of care.
SELECT ubicacion, count(*)::BIGINT AS count
FROM clean
GROUP BY ubicacion
ORDER BY count DESC, ubicacion ASC
