-- Clean cases per sex.
SELECT sexo, count(*)::BIGINT AS count
FROM clean
GROUP BY sexo
ORDER BY count DESC, sexo ASC
