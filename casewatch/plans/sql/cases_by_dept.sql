-- The 15 departments with most clean cases.
SELECT departamento, count(*)::BIGINT AS count
FROM clean
GROUP BY departamento
ORDER BY count DESC, departamento ASC
LIMIT 15
