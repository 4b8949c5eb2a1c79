WITH visits AS (
    SELECT camis, inspection_date, count(*) AS num_records,
        max((critical_flag = 'Critical')::INT) AS label, max(score) AS score
    FROM clean_inspections
    WHERE inspection_date::DATE <> DATE '1900-01-01'
    GROUP BY camis, inspection_date
)
SELECT *,
    count(*) OVER past AS prior_visits,
    coalesce(sum(label) OVER past, 0)::BIGINT AS prior_critical_visits,
    avg(score) OVER past AS prior_mean_score,
    last_value(label) OVER past AS prev_label,
    last_value(score) OVER past AS prev_score,
    (inspection_date::DATE - last_value(inspection_date::DATE) OVER past)::INT AS days_since_prev
FROM visits
WINDOW past AS (PARTITION BY camis ORDER BY inspection_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
