-- Each response with its objects, which are null unless it is good.
WITH arrays AS (
    SELECT * EXCLUDE (body),
        CASE WHEN status_code = 200 AND json_valid(body) THEN
            CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
        END AS items
    FROM feed_pages
)
SELECT * EXCLUDE (items),
    CASE WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items) THEN items END AS objects
FROM arrays
