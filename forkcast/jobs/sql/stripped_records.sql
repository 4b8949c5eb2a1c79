-- Every record as reported: stripped, with its date and score parsed, and nothing imputed.
WITH stripped AS (
    SELECT row_id, trim(COLUMNS(* EXCLUDE (row_id, score)), $white_space) FROM inspections
)
SELECT stripped.* REPLACE (
        CASE WHEN regexp_full_match(inspection_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
            AND inspection_date >= '0001'
            THEN try_strptime(inspection_date, '%Y-%m-%dT%H:%M:%S.%g') END AS inspection_date
    ),
    score
FROM stripped JOIN known_scores USING (row_id)
