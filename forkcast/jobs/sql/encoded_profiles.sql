SELECT p.dba AS name,
    score,
    (SELECT code::DOUBLE FROM fit_encoders WHERE column_name = 'action' AND value = p.action) AS action,
    num_inspections,
    violation_percentage,
    inspection_year,
    inspection_month,
    percentage_critical,
    percentage_not_critical,
    critical_to_non_critical_ratio,
    (SELECT code::DOUBLE FROM fit_encoders WHERE column_name = 'boro' AND value = p.boro) AS boro,
    (SELECT code::DOUBLE FROM fit_encoders WHERE column_name = 'cuisine_description' AND value = p.cuisine_description)
        AS cuisine_description,
    (SELECT code::DOUBLE FROM fit_encoders WHERE column_name = 'dba' AND value = p.dba) AS dba,
    (SELECT code::DOUBLE FROM fit_encoders WHERE column_name = 'prev_violation_code' AND value = p.prev_violation_code)
        AS prev_violation_code,
    (SELECT code::DOUBLE FROM fit_encoders WHERE column_name = 'prev_critical'
        AND value = p.prev_critical) AS prev_critical,
    violation_code_freq,
    violation_code_freq_by_camis
FROM name_profiles AS p
