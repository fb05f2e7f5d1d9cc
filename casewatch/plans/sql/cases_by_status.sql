-- Clean cases per outcome.
SELECT recuperado, count(*)::BIGINT AS count
FROM clean
GROUP BY recuperado
ORDER BY count DESC, recuperado ASC
