SELECT dba, (row_number() OVER (PARTITION BY dba ORDER BY inspection_date DESC, row_id DESC))::INT AS recency,
    row_id, camis, inspection_date, score,
    action, boro, cuisine_description, prev_violation_code, prev_critical, critical_flag
FROM build_features_deployed
QUALIFY recency <= 10
