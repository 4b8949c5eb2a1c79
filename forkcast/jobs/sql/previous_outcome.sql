SELECT row_id,
    coalesce(lag(violation_code) OVER in_order, 'Unknown') AS prev_violation_code,
    coalesce(lag(critical_flag) OVER in_order, 'Unknown') AS prev_critical
FROM clean_inspections
WINDOW in_order AS (PARTITION BY camis ORDER BY inspection_date, row_id)
