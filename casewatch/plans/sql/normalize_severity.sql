-- Raw severity mapped to Leve, Grave, Moderado, Fallecido or N/A.
SELECT id_de_caso, CASE upper(estado) WHEN 'LEVE' THEN 'Leve' WHEN 'GRAVE' THEN 'Grave' WHEN 'MODERADO' THEN 'Moderado' WHEN 'FALLECIDO' THEN 'Fallecido' ELSE 'N/A' END AS estado
FROM case_records
