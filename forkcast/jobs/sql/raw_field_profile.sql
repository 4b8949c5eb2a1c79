SELECT column_name,
    coalesce(sum(num_rows) FILTER (value IS NULL), 0)::BIGINT AS num_nulls,
    coalesce(sum(num_rows) FILTER (value IN ('nan', 'NaN')), 0)::BIGINT AS num_tokens,
    coalesce(sum(num_rows) FILTER (value <> trim(value, $white_space)), 0)::BIGINT AS num_padded,
    count(value) AS num_distinct,
    first(value ORDER BY num_rows DESC, value) FILTER (value IS NOT NULL) AS mode_value,
    coalesce(max(num_rows) FILTER (value IS NOT NULL), 0) AS mode_rows
FROM unnest([
    'camis', 'dba', 'boro', 'zipcode', 'cuisine_description', 'inspection_date', 'action', 'violation_code',
    'critical_flag', 'score', 'grade'
]) AS fields(column_name)
LEFT JOIN raw_value_counts USING (column_name)
GROUP BY column_name
