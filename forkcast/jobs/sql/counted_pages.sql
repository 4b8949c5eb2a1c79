-- The last good response for each page.
SELECT *
FROM judged_responses
WHERE objects IS NOT NULL
QUALIFY response_id = max(response_id) OVER (PARTITION BY pull_id, page_offset)
