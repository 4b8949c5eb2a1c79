SELECT row_id, violation_code,
    row_number() OVER (PARTITION BY violation_code ORDER BY inspection_date, row_id) - 1 AS prior_uses,
    1 / (prior_uses + 1e-5) * exp(-1 / (prior_uses + 1e-5)) AS violation_code_freq
FROM clean_inspections
