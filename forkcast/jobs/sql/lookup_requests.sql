-- DuckDB upper-cases one letter at a time, so the sharp s is expanded by hand.
WITH requests AS (SELECT DISTINCT request_id, upper(replace(dba, 'ß', 'SS')) AS dba_input FROM name_requests)
SELECT request_id, dba_input, coalesce(num_records, 0) AS num_records, dba IS NOT NULL AS found
FROM requests LEFT JOIN served_names ON dba = dba_input
