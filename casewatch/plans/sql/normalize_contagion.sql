-- Raw contagion source mapped to Relacionado, Importado, En Estudio or Desconocido.
SELECT id_de_caso, CASE upper(fuente_tipo_contagio) WHEN 'RELACIONADO' THEN 'Relacionado' WHEN 'IMPORTADO' THEN 'Importado' WHEN 'EN ESTUDIO' THEN 'En Estudio' ELSE 'Desconocido' END AS tipo_contagio
FROM case_records
