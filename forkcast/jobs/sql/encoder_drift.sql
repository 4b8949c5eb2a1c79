WITH refitted AS (
    SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS new_code,
        count(*) AS uses
    FROM rebuild_with_updates
    UNPIVOT (value FOR column_name IN (action, boro, cuisine_description, dba, prev_violation_code, prev_critical))
    GROUP BY column_name, value
)
SELECT column_name, value, code AS old_code, new_code,
    CASE WHEN code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'removed'
        WHEN code <> new_code THEN 'shifted' ELSE 'same' END AS status,
    coalesce(uses, 0) AS num_rows
FROM fit_encoders FULL JOIN refitted USING (column_name, value)
