-- Every object of every counted page.
SELECT pull_id, page_offset, (generate_subscripts(objects, 1) - 1)::INT AS position, response_id,
    unnest(objects) AS item
FROM counted_pages
