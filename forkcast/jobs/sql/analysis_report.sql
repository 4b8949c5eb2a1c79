WITH rows_by_chart AS (
    SELECT critical_flag,
        unnest([
            {chart: 'critical_by_boro', category: boro, outcome: 'all'},
            {chart: 'critical_rate_by_year', category: inspection_year::VARCHAR, outcome: 'all'},
            {chart: 'critical_rate_by_month', category: inspection_month::VARCHAR, outcome: 'all'},
            {chart: 'outcomes_by_month', category: inspection_month::VARCHAR, outcome: critical_flag},
            {chart: 'outcome_transitions', category: prev_critical, outcome: critical_flag}
        ], recursive := true)
    FROM build_features_exploratory
)
SELECT chart, category, outcome, count(*) AS num_rows,
    CASE WHEN chart = 'critical_by_boro' THEN count(*) FILTER (critical_flag = 'Critical')
        WHEN chart LIKE 'critical_rate%' THEN avg((critical_flag = 'Critical')::INT)
        ELSE count(*) END::DOUBLE AS value
FROM rows_by_chart
GROUP BY chart, category, outcome
