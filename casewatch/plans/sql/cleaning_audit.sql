-- Rows in, dropped and kept by the cleaning.
SELECT rows_in, rows_in - rows_out AS rows_dropped, rows_out
FROM (SELECT (SELECT count(*) FROM case_records)::BIGINT AS rows_in, (SELECT count(*) FROM clean)::BIGINT AS rows_out)
