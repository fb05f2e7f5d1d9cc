-- The raw case columns under their clean names.
SELECT
    fecha_reporte_web AS fecha_reporte, id_de_caso, fecha_de_notificaci_n AS fecha_notificacion,
    departamento AS departamento_cod, departamento_nom AS departamento, ciudad_municipio,
    ciudad_municipio_nom AS municipio, edad, unidad_medida, sexo, fuente_tipo_contagio AS tipo_contagio,
    ubicacion, estado, pais_viajo_1_cod, pais_viajo_1_nom, recuperado, fecha_inicio_sintomas,
    fecha_muerte, fecha_diagnostico, fecha_recuperado, tipo_recuperacion,
    per_etn_ AS cod_etnia, nom_grupo_ AS grupo_etnico
FROM case_records
