-- Rows of the raw case table.
SELECT count(*)::BIGINT AS total FROM case_records
