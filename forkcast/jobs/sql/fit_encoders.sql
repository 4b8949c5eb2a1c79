SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
FROM build_features_deployed
UNPIVOT (value FOR column_name IN (action, boro, cuisine_description, dba, prev_violation_code, prev_critical))
GROUP BY column_name, value
