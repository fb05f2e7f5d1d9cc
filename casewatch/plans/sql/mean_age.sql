-- Mean age in years of the clean cases, summed exactly as whole 1/4380-year units (12 x 365).
SELECT sum(round(edad_anios * 4380)::BIGINT)::DOUBLE / (count(edad_anios) * 4380.0) AS mean_age FROM clean
