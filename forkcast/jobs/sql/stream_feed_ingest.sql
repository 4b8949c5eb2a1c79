SELECT pull_id, page_offset, position, response_id,
    item ->> 'camis' AS camis,
    item ->> 'dba' AS dba,
    item ->> 'boro' AS boro,
    item ->> 'zipcode' AS zipcode,
    item ->> 'cuisine_description' AS cuisine_description,
    item ->> 'inspection_date' AS inspection_date,
    item ->> 'action' AS action,
    item ->> 'violation_code' AS violation_code,
    item ->> 'critical_flag' AS critical_flag,
    item ->> 'score' AS score,
    item ->> 'grade' AS grade
FROM landed_objects
