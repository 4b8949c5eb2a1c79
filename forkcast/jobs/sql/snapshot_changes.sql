WITH sides AS (
    SELECT false AS is_new, * FROM inspections
    UNION ALL BY NAME
    SELECT true AS is_new, * FROM merge_inspection_updates
), copies AS (
    SELECT *,
        [camis, dba, boro, zipcode, cuisine_description, inspection_date, action, violation_code, critical_flag,
            score, grade] AS cells,
        row_number() OVER (PARTITION BY is_new, cells ORDER BY row_id) AS copy_number
    FROM sides
), unmatched AS (
    SELECT * FROM copies QUALIFY count(*) OVER (PARTITION BY cells, copy_number) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY is_new, camis, inspection_date, violation_code ORDER BY row_id) AS place
    FROM unmatched
), paired AS (
    SELECT *, lag(row_id) OVER pair AS old_id, lag(cells) OVER pair AS old_cells
    FROM numbered
    WINDOW pair AS (PARTITION BY camis, inspection_date, violation_code, place ORDER BY is_new)
    QUALIFY lead(row_id) OVER pair IS NULL
)
SELECT CASE WHEN NOT is_new THEN 'removed' WHEN old_id IS NULL THEN 'added' ELSE 'corrected' END AS change,
    row_id,
    if(is_new, old_id, row_id) AS old_row_id,
    [field FOR field, i IN ['camis', 'dba', 'boro', 'zipcode', 'cuisine_description', 'inspection_date', 'action',
        'violation_code', 'critical_flag', 'score', 'grade']
        IF old_id IS NOT NULL AND cells[i] IS DISTINCT FROM old_cells[i]] AS changed_fields,
    camis, dba, boro, zipcode, cuisine_description, inspection_date, action, violation_code, critical_flag, score, grade
FROM paired
