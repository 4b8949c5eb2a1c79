WITH cells AS (
    SELECT split, label, (score >= 14)::INT AS prediction, 1 AS num_rows FROM design_matrix
    UNION ALL
    SELECT CASE cell // 4 WHEN 0 THEN 'train' ELSE 'test' END, (cell // 2 % 2)::INT, (cell % 2)::INT, 0
    FROM range(8) AS grid(cell)
)
SELECT split, label, prediction, sum(num_rows)::BIGINT AS num_rows FROM cells GROUP BY ALL
