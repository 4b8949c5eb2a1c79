SELECT coalesce(deployed.split, 'trimmed') AS deployed_role, coalesce(exploratory.split, 'trimmed') AS exploratory_role,
    count(*) AS num_rows,
    count(*) FILTER (critical_flag = 'Critical') AS critical_rows,
    count(DISTINCT camis) AS num_restaurants
FROM clean_inspections
LEFT JOIN design_matrix AS deployed USING (row_id)
LEFT JOIN design_matrix_exploratory AS exploratory USING (row_id)
GROUP BY ALL
