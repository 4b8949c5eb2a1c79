SELECT row_id,
    row_number() OVER (PARTITION BY camis ORDER BY inspection_date, row_id) - 1 AS total_by_camis,
    row_number() OVER (PARTITION BY camis, violation_code ORDER BY inspection_date, row_id) - 1 AS same_code,
    coalesce(same_code / nullif(total_by_camis, 0), 0) AS violation_code_freq_by_camis
FROM clean_inspections
