WITH counts AS (
    SELECT 'deployed' AS preset, split, label, count(*) AS num_rows FROM design_matrix GROUP BY split, label
    UNION ALL
    SELECT 'exploratory', split, label, count(*) FROM design_matrix_exploratory GROUP BY split, label
)
SELECT *,
    sum(num_rows) OVER in_split / sum(num_rows) OVER (PARTITION BY preset) AS split_share,
    sum(num_rows) OVER in_split / (num_rows * count(*) OVER in_split) AS weight
FROM counts
WINDOW in_split AS (PARTITION BY preset, split)
