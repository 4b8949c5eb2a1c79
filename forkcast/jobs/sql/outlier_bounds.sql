WITH cells AS (
    SELECT column_name, value::DOUBLE AS value
    FROM untrimmed_features
    UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (num_inspections, score, critical_to_non_critical_ratio, num_critical))
), bounds AS (
    SELECT column_name, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high
    FROM cells
    GROUP BY column_name
)
SELECT column_name, low, high, count(*) FILTER (value < low) AS rows_below, count(*) FILTER (value > high) AS rows_above
FROM unnest(['num_inspections', 'score', 'critical_to_non_critical_ratio', 'num_critical']) AS trimmed(column_name)
LEFT JOIN cells USING (column_name)
LEFT JOIN bounds USING (column_name)
GROUP BY column_name, low, high
