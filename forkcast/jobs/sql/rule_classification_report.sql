WITH classes AS (
    SELECT split, label, num_rows AS hits,
        sum(num_rows) OVER (PARTITION BY split, label) AS size,
        coalesce(hits / nullif(sum(num_rows) OVER (PARTITION BY split, prediction), 0), 0) AS p,
        coalesce(hits / nullif(size, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM rule_confusion_matrix
    QUALIFY label = prediction AND sum(num_rows) OVER (PARTITION BY split) > 0
), lines AS (
    SELECT split, CASE label WHEN 0 THEN 'Not Critical' ELSE 'Critical' END AS line, p, r, f, size FROM classes
    UNION ALL
    SELECT split, 'macro avg', avg(p), avg(r), avg(f), sum(size) FROM classes GROUP BY split
    UNION ALL
    SELECT split, 'weighted avg', sum(p * size) / sum(size), sum(r * size) / sum(size), sum(f * size) / sum(size),
        sum(size)
    FROM classes
    GROUP BY split
), overall AS (
    SELECT split, sum(hits) / sum(size) AS accuracy, avg(r) FILTER (size > 0) AS balanced_accuracy
    FROM classes
    GROUP BY split
)
SELECT split, line, p AS "precision", r AS recall, f AS f1, size::BIGINT AS support, accuracy, balanced_accuracy
FROM lines JOIN overall USING (split)
