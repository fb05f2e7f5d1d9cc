-- Raw place of care mapped to Casa, Hospital, UCI, Fallecido or N/A.
SELECT id_de_caso, CASE upper(ubicacion) WHEN 'CASA' THEN 'Casa' WHEN 'HOSPITAL' THEN 'Hospital' WHEN 'HOSPITAL UCI' THEN 'UCI' WHEN 'FALLECIDO' THEN 'Fallecido' ELSE 'N/A' END AS ubicacion
FROM case_records
