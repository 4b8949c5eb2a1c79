WITH filled AS (
    SELECT row_id,
        coalesce(camis, (SELECT mode_value FROM raw_field_profile WHERE column_name = 'camis')) AS camis,
        coalesce(dba, (SELECT mode_value FROM raw_field_profile WHERE column_name = 'dba')) AS dba,
        coalesce(boro, (SELECT mode_value FROM raw_field_profile WHERE column_name = 'boro')) AS boro,
        coalesce(zipcode, (SELECT mode_value FROM raw_field_profile WHERE column_name = 'zipcode')) AS zipcode,
        coalesce(cuisine_description, 'Other') AS cuisine_description,
        coalesce(inspection_date, (SELECT mode_value FROM raw_field_profile WHERE column_name = 'inspection_date'))
            AS inspection_date,
        coalesce(action, 'Not Yet Inspected') AS action,
        coalesce(violation_code, (SELECT mode_value FROM raw_field_profile WHERE column_name = 'violation_code'))
            AS violation_code,
        coalesce(critical_flag, (SELECT mode_value FROM raw_field_profile WHERE column_name = 'critical_flag'))
            AS critical_flag,
        coalesce(grade, (SELECT mode_value FROM raw_field_profile WHERE column_name = 'grade')) AS grade
    FROM inspections
), stripped AS (
    SELECT row_id, trim(coalesce(nullif(nullif(COLUMNS(* EXCLUDE (row_id)), 'nan'), 'NaN'), 'N/A'), $white_space)
    FROM filled
), dated AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(inspection_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
            AND inspection_date >= '0001'
            THEN try_strptime(inspection_date, '%Y-%m-%dT%H:%M:%S.%g') END AS inspection_date,
        CASE critical_flag WHEN 'Not Applicable' THEN 'Not Critical' ELSE critical_flag END AS critical_flag
    )
    FROM stripped
)
SELECT row_id, camis, dba, boro, zipcode, cuisine_description, inspection_date, action, violation_code, critical_flag,
    score, grade,
    year(inspection_date)::INT AS inspection_year,
    month(inspection_date)::INT AS inspection_month,
    day(inspection_date)::INT AS inspection_day
FROM dated JOIN impute_scores USING (row_id)
WHERE inspection_date IS NOT NULL
