WITH boxes AS (
    SELECT outcome, critical_to_non_critical_ratio AS ratio,
        quantile_cont(ratio, 0.25) OVER same_outcome AS q1,
        quantile_cont(ratio, 0.5) OVER same_outcome AS median,
        quantile_cont(ratio, 0.75) OVER same_outcome AS q3,
        ratio < q1 - 1.5 * (q3 - q1) AS too_low,
        ratio > q3 + 1.5 * (q3 - q1) AS too_high
    FROM coded_outcomes
    WINDOW same_outcome AS (PARTITION BY outcome)
)
SELECT outcome, count(*) AS num_rows, q1, median, q3,
    least(min(ratio) FILTER (NOT too_low), q1) AS whisker_low,
    greatest(max(ratio) FILTER (NOT too_high), q3) AS whisker_high,
    count(*) FILTER (too_low) AS outliers_low,
    count(*) FILTER (too_high) AS outliers_high
FROM boxes
GROUP BY outcome, q1, median, q3
