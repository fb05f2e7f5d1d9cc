-- Raw outcome mapped to Activo, Fallecido, Recuperado or N/A.
SELECT id_de_caso, CASE upper(recuperado) WHEN 'ACTIVO' THEN 'Activo' WHEN 'FALLECIDO' THEN 'Fallecido' WHEN 'RECUPERADO' THEN 'Recuperado' ELSE 'N/A' END AS recuperado
FROM case_records
