SELECT
    row_id,
    CASE WHEN camis IN ('nan', 'NaN') THEN 'N/A' ELSE camis END AS camis,
    inspection_date,
    score,
    CASE WHEN action IN ('nan', 'NaN') THEN 'N/A' ELSE action END AS action,
    num_inspections,
    violation_percentage,
    inspection_year,
    inspection_month,
    percentage_critical,
    percentage_not_critical,
    critical_to_non_critical_ratio,
    CASE WHEN boro IN ('nan', 'NaN') THEN 'N/A' ELSE boro END AS boro,
    CASE WHEN cuisine_description IN ('nan', 'NaN') THEN 'N/A' ELSE cuisine_description END AS cuisine_description,
    CASE WHEN dba IN ('nan', 'NaN') THEN 'N/A' ELSE dba END AS dba,
    CASE WHEN prev_violation_code IN ('nan', 'NaN') THEN 'N/A' ELSE prev_violation_code END AS prev_violation_code,
    CASE WHEN prev_critical IN ('nan', 'NaN') THEN 'N/A' ELSE prev_critical END AS prev_critical,
    violation_code_freq,
    violation_code_freq_by_camis,
    CASE WHEN critical_flag IN ('nan', 'NaN') THEN 'N/A' ELSE critical_flag END AS critical_flag
FROM untrimmed_features
QUALIFY num_inspections BETWEEN quantile_cont(num_inspections, 0.01) OVER ()
    AND quantile_cont(num_inspections, 0.99) OVER ()
    AND score BETWEEN quantile_cont(score, 0.01) OVER () AND quantile_cont(score, 0.99) OVER ()
    AND critical_to_non_critical_ratio BETWEEN quantile_cont(critical_to_non_critical_ratio, 0.01) OVER ()
        AND quantile_cont(critical_to_non_critical_ratio, 0.99) OVER ()
    AND num_critical BETWEEN quantile_cont(num_critical, 0.01) OVER () AND quantile_cont(num_critical, 0.99) OVER ()
