-- Raw sex mapped to F, M or Desconocido.
SELECT id_de_caso, CASE WHEN upper(sexo) IN ('F', 'FEMENINO') THEN 'F' WHEN upper(sexo) IN ('M', 'MASCULINO') THEN 'M' ELSE 'Desconocido' END AS sexo
FROM case_records
