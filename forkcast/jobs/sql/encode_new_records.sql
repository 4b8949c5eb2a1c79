WITH encoded AS (
    SELECT row_id,
        (SELECT code FROM fit_encoders WHERE column_name = 'action' AND value = r.action) AS action,
        (SELECT code FROM fit_encoders WHERE column_name = 'boro' AND value = r.boro) AS boro,
        (SELECT code FROM fit_encoders WHERE column_name = 'cuisine_description' AND value = r.cuisine_description)
            AS cuisine_description,
        (SELECT code FROM fit_encoders WHERE column_name = 'dba' AND value = r.dba) AS dba,
        (SELECT code FROM fit_encoders WHERE column_name = 'prev_violation_code' AND value = r.prev_violation_code)
            AS prev_violation_code,
        (SELECT code FROM fit_encoders WHERE column_name = 'prev_critical' AND value = r.prev_critical) AS prev_critical
    FROM rebuild_with_updates AS r
    WHERE row_id NOT IN (SELECT row_id FROM inspections)
)
SELECT *,
    (6 - list_count([action, boro, cuisine_description, dba, prev_violation_code, prev_critical]))::INT AS num_unseen,
    num_unseen = 0 AS accepted
FROM encoded
