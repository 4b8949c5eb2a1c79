WITH cells AS (
    SELECT column_name, value::DOUBLE AS value
    FROM frequency_survivors
    UNPIVOT (value FOR column_name IN (score, violation_percentage, num_inspections, num_critical))
), ranges AS (
    SELECT column_name,
        min(value) - 0.5 * (min(value) = max(value))::INT AS lo,
        max(value) + 0.5 * (min(value) = max(value))::INT AS hi
    FROM cells
    GROUP BY column_name
), counts AS (
    SELECT column_name, least(floor((20 * (value - lo)) / (hi - lo)), 19)::INT AS bin, count(*) AS num_rows
    FROM cells JOIN ranges USING (column_name)
    GROUP BY ALL
)
SELECT column_name, bin,
    lo + bin * (hi - lo) / 20 AS bin_low, lo + (bin + 1) * (hi - lo) / 20 AS bin_high, coalesce(num_rows, 0) AS num_rows
FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges) LEFT JOIN counts USING (column_name, bin)
