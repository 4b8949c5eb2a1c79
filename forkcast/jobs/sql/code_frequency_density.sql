WITH shapes AS (
    SELECT outcome, stddev_samp(violation_code_freq) * pow(count(*), -0.2) AS bandwidth,
        min(violation_code_freq) - 2 * bandwidth AS first_x, max(violation_code_freq) + 2 * bandwidth AS last_x
    FROM coded_outcomes
    GROUP BY outcome
    HAVING count(DISTINCT violation_code_freq) > 1
), grid AS (
    SELECT *, first_x + point * (last_x - first_x) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes)
), curves AS (
    SELECT outcome, point, x, bandwidth,
        avg(exp(-0.5 * pow((x - violation_code_freq) / bandwidth, 2))) / (bandwidth * sqrt(2 * pi())) AS height
    FROM grid JOIN coded_outcomes USING (outcome)
    GROUP BY outcome, point, x, bandwidth
)
SELECT outcome, point, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density, bandwidth FROM curves
