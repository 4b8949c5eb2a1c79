SELECT coalesce(earlier.row_id, later.row_id) AS row_id,
    CASE WHEN earlier.row_id IS NULL THEN 'insert' WHEN later.row_id IS NULL THEN 'delete' ELSE 'update' END AS change,
    later.* EXCLUDE (row_id)
FROM stream_history_features AS earlier
FULL JOIN stream_history_features(merge_inspection_updates) AS later ON earlier.row_id = later.row_id
WHERE earlier IS DISTINCT FROM later
