-- The cleaned records with all production history columns.
SELECT *
FROM clean_inspections
JOIN violation_history USING (row_id)
JOIN critical_history USING (row_id)
JOIN code_frequency_decay USING (row_id, violation_code)
JOIN restaurant_code_share USING (row_id)
JOIN previous_outcome USING (row_id)
WHERE preset = 'deployed'
