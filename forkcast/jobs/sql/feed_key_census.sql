WITH entries AS (
    SELECT item, unnest(list_distinct(json_keys(item))) AS json_key
    FROM landed_objects JOIN ingest_feed_pages USING (pull_id, page_offset, position)
), typed AS (
    SELECT json_key, json_type(item, '/' || replace(replace(json_key, '~', '~0'), '/', '~1')) AS kind FROM entries
)
SELECT json_key, count(*) AS num_objects,
    count(*) FILTER (kind = 'NULL') AS num_nulls,
    count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS num_unquoted,
    json_key IN (
        'camis', 'dba', 'boro', 'zipcode', 'cuisine_description', 'inspection_date', 'action',
        'violation_code', 'critical_flag', 'score', 'grade'
    ) AS declared
FROM typed
GROUP BY json_key
