WITH records AS (
    SELECT * REPLACE (CASE critical_flag WHEN 'Not Applicable' THEN 'Not Critical'
        ELSE critical_flag END AS critical_flag)
    FROM stripped_records
    WHERE camis IS NOT NULL AND inspection_date IS NOT NULL
)
SELECT row_id, camis, inspection_date,
    count(*) OVER past AS num_inspections,
    count(*) FILTER (critical_flag = 'Critical') OVER past AS num_critical,
    count(*) FILTER (critical_flag = 'Not Critical') OVER past AS num_not_critical,
    coalesce(last_value(violation_code) OVER past, 'Unknown') AS prev_violation_code,
    coalesce(last_value(critical_flag) OVER past, 'Unknown') AS prev_critical
FROM records
WINDOW past AS (PARTITION BY camis ORDER BY inspection_date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
