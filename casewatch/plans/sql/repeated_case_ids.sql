-- Case ids of several rows, with the number of different rows among them.
SELECT id_de_caso, count(*)::BIGINT AS row_count, count(DISTINCT case_records)::BIGINT AS version_count
FROM case_records
WHERE id_de_caso IS NOT NULL
GROUP BY id_de_caso
HAVING count(*) > 1
