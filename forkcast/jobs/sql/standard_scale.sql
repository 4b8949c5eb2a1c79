WITH cells AS (
    SELECT * FROM design_matrix_exploratory UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (row_id, split, label))))
), moments AS (
    SELECT feature, avg(value) AS mean, CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
), scaled AS (
    SELECT row_id, split, label, feature, (value - mean) / deviation AS z FROM cells LEFT JOIN moments USING (feature)
)
SELECT * FROM scaled PIVOT (first(z) FOR feature IN (
    'score', 'num_inspections', 'violation_percentage', 'inspection_year', 'inspection_month',
    'percentage_critical', 'percentage_not_critical', 'critical_to_non_critical_ratio', 'boro',
    'cuisine_description', 'dba', 'zipcode', 'prev_violation_code', 'prev_critical', 'violation_code_freq',
    'violation_code_freq_by_camis'
))
