SELECT
    row_id, camis, inspection_date, score, num_inspections, violation_percentage, inspection_year,
    inspection_month, percentage_critical, percentage_not_critical, critical_to_non_critical_ratio, boro,
    cuisine_description, dba, zipcode, prev_violation_code, prev_critical, violation_code_freq,
    violation_code_freq_by_camis, critical_flag
FROM frequency_survivors
QUALIFY num_inspections BETWEEN quantile_cont(num_inspections, 0.01) OVER ()
    AND quantile_cont(num_inspections, 0.99) OVER ()
    AND score BETWEEN quantile_cont(score, 0.01) OVER () AND quantile_cont(score, 0.99) OVER ()
    AND critical_to_non_critical_ratio BETWEEN quantile_cont(critical_to_non_critical_ratio, 0.01) OVER ()
        AND quantile_cont(critical_to_non_critical_ratio, 0.99) OVER ()
    AND num_critical BETWEEN quantile_cont(num_critical, 0.01) OVER () AND quantile_cont(num_critical, 0.99) OVER ()
