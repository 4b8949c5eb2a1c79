WITH records AS (
    SELECT row_id, dba, (critical_flag = 'Critical')::INT AS label,
        row_number() OVER (PARTITION BY dba ORDER BY inspection_date, row_id) - 1 AS num_records
    FROM build_features_deployed
)
SELECT * FROM records JOIN running_profiles USING (dba, num_records)
