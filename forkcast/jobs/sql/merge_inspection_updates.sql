WITH deciding AS (
    SELECT * FROM inspection_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, update_id DESC) = 1
), standing AS (
    SELECT * FROM inspections WHERE row_id NOT IN (SELECT row_id FROM deciding)
    UNION ALL BY NAME
    SELECT * FROM deciding WHERE NOT withdrawn
)
SELECT row_id,
    camis, dba, boro, zipcode, cuisine_description, inspection_date, action, violation_code, critical_flag, score, grade
FROM standing
