SELECT row_id,
    CASE row_number() OVER (PARTITION BY f.dba ORDER BY inspection_date DESC, row_id DESC)
        WHEN 1 THEN 'test' ELSE 'train' END AS split,
    (critical_flag = 'Critical')::INT AS label,
    score,
    (dense_rank() OVER (ORDER BY f.action) - 1)::DOUBLE AS action,
    num_inspections::DOUBLE AS num_inspections,
    violation_percentage,
    inspection_year::DOUBLE AS inspection_year,
    inspection_month::DOUBLE AS inspection_month,
    percentage_critical,
    percentage_not_critical,
    critical_to_non_critical_ratio,
    (dense_rank() OVER (ORDER BY f.boro) - 1)::DOUBLE AS boro,
    (dense_rank() OVER (ORDER BY f.cuisine_description) - 1)::DOUBLE AS cuisine_description,
    (dense_rank() OVER (ORDER BY f.dba) - 1)::DOUBLE AS dba,
    (dense_rank() OVER (ORDER BY f.prev_violation_code) - 1)::DOUBLE AS prev_violation_code,
    (dense_rank() OVER (ORDER BY f.prev_critical) - 1)::DOUBLE AS prev_critical,
    violation_code_freq,
    violation_code_freq_by_camis
FROM build_features_deployed AS f
