WITH counts AS (
    SELECT DISTINCT score AS threshold,
        count(*) FILTER (critical_flag = 'Critical') OVER (ORDER BY score DESC) AS true_positives,
        count(*) FILTER (critical_flag <> 'Critical') OVER (ORDER BY score DESC) AS false_positives,
        count(*) FILTER (critical_flag = 'Critical') OVER () - true_positives AS false_negatives,
        count(*) FILTER (critical_flag <> 'Critical') OVER () - false_positives AS true_negatives
    FROM clean_inspections
    WHERE score IS NOT NULL
)
SELECT *,
    true_positives / (true_positives + false_positives) AS "precision",
    coalesce(true_positives / nullif(true_positives + false_negatives, 0), 0) AS recall,
    (recall + coalesce(true_negatives / nullif(true_negatives + false_positives, 0), 0)) / 2 AS balanced_accuracy
FROM counts
