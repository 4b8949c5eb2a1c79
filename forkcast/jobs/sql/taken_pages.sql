-- Each pull's counted pages up to its first empty one.
SELECT *,
    page_offset = lag(page_offset + page_limit, 1, 0) OVER (PARTITION BY pull_id ORDER BY page_offset) AS in_step
FROM counted_pages
QUALIFY coalesce(page_offset <= min(page_offset) FILTER (len(objects) = 0) OVER (PARTITION BY pull_id), true)
