SELECT dba, row_id, score, inspection_year, inspection_month, percentage_critical, percentage_not_critical,
    critical_to_non_critical_ratio, boro, cuisine_description, prev_critical, critical_flag
FROM build_features_deployed
QUALIFY row_number() OVER (PARTITION BY dba ORDER BY inspection_date DESC, row_id DESC) = 1
