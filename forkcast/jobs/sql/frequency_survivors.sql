-- The records that the frequency trim keeps, with the exploratory history columns.
SELECT * EXCLUDE (low, high),
    row_number() OVER (PARTITION BY camis ORDER BY inspection_date, row_id) - 1 AS total_by_camis,
    row_number() OVER (PARTITION BY camis, violation_code ORDER BY inspection_date, row_id) - 1 AS same_code,
    coalesce(same_code / nullif(total_by_camis, 0), 0) AS violation_code_freq_by_camis,
    coalesce(lag(violation_code) OVER in_order, 'Unknown') AS prev_violation_code,
    coalesce(lag(critical_flag) OVER in_order, 'Unknown') AS prev_critical
FROM clean_inspections
JOIN violation_history USING (row_id)
JOIN critical_history USING (row_id)
JOIN trim_code_frequency USING (row_id)
WHERE preset = 'exploratory'
WINDOW in_order AS (PARTITION BY camis ORDER BY inspection_date, row_id)
