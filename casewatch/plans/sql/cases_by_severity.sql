-- Clean cases per severity.
SELECT estado, count(*)::BIGINT AS count
FROM clean
GROUP BY estado
ORDER BY count DESC, estado ASC
