WITH flagged AS (
    SELECT 'deployed' AS preset, -1 AS first_count, contains(action, 'Violations were cited')::INT AS has_violation, *
    FROM clean_inspections
    UNION ALL
    SELECT 'exploratory', 0, (contains(action, 'Violations were cited') OR contains(action, 'Establishment'))::INT, *
    FROM clean_inspections
), counted AS (
    SELECT preset, row_id, has_violation,
        coalesce(sum(has_violation) OVER past, 0)::BIGINT AS cumulative_violations,
        count(*) OVER past + first_count AS num_inspections
    FROM flagged
    WINDOW past AS (
        PARTITION BY preset, camis ORDER BY inspection_date, row_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE WHEN num_inspections > 0 THEN cumulative_violations / num_inspections ELSE 0 END AS violation_percentage
FROM counted
