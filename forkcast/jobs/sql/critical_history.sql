WITH counted AS (
    SELECT row_id,
        count(*) FILTER (critical_flag = 'Critical') OVER past AS num_critical,
        count(*) FILTER (critical_flag = 'Not Critical') OVER past AS num_not_critical
    FROM clean_inspections
    WINDOW past AS (PARTITION BY camis ORDER BY inspection_date, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
    coalesce(num_critical / nullif(num_critical + num_not_critical, 0), 0) AS percentage_critical,
    coalesce(num_not_critical / nullif(num_critical + num_not_critical, 0), 0) AS percentage_not_critical,
    num_critical / (num_not_critical + 1) AS critical_to_non_critical_ratio
FROM counted
