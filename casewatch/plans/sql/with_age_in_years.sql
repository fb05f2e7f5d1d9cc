-- Age in years from the raw age and its unit.
SELECT id_de_caso, CASE WHEN unidad_medida = 2 THEN edad::DOUBLE / 12 WHEN unidad_medida = 3 THEN edad::DOUBLE / 365 ELSE edad::DOUBLE END AS edad_anios
FROM case_records
