SELECT row_number() OVER (ORDER BY pull_id, page_offset, position) - 1 AS row_id, * EXCLUDE (response_id)
FROM stream_feed_ingest
WHERE response_id IN (SELECT response_id FROM taken_pages)
    AND pull_id IN (SELECT pull_id FROM feed_pull_audit WHERE complete)
