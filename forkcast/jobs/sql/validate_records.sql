SELECT row_id, 'missing_camis' AS rule FROM stripped_records WHERE camis IS NULL OR camis IN ('', 'nan', 'NaN')
UNION ALL
SELECT row_id, 'missing_name' FROM stripped_records WHERE dba IS NULL OR dba IN ('', 'nan', 'NaN')
UNION ALL
SELECT row_id, 'bad_date' FROM stripped_records WHERE inspection_date IS NULL
UNION ALL
SELECT row_id, 'unknown_flag' FROM stripped_records
WHERE critical_flag IS NULL OR critical_flag NOT IN ('Critical', 'Not Critical', 'Not Applicable')
UNION ALL
SELECT row_id, 'unknown_grade' FROM stripped_records WHERE grade NOT IN ('A', 'B', 'C', 'N', 'Z', 'P')
UNION ALL
SELECT row_id, 'bad_score' FROM inspections JOIN known_scores USING (row_id)
WHERE inspections.score IS NOT NULL AND known_scores.score IS NULL
UNION ALL
SELECT row_id, 'repeat' FROM inspections
QUALIFY row_id > min(row_id) OVER (PARTITION BY
    camis, dba, boro, zipcode, cuisine_description, inspection_date, action, violation_code, critical_flag, score, grade
)
