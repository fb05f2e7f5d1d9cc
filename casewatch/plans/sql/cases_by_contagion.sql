-- Clean cases per contagion type.
SELECT tipo_contagio, count(*)::BIGINT AS count
FROM clean
GROUP BY tipo_contagio
ORDER BY count DESC, tipo_contagio ASC
