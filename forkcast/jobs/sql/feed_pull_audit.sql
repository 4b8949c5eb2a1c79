WITH tried AS (
    SELECT pull_id, count(*) AS responses, count(*) FILTER (objects IS NULL) AS bad_responses
    FROM judged_responses
    GROUP BY pull_id
), received AS (
    SELECT pull_id, bool_and(in_step) AND min(len(objects)) = 0 AS whole, count(*) AS taken, sum(len(objects)) AS held
    FROM taken_pages
    GROUP BY pull_id
)
SELECT pull_id, coalesce(whole, false) AS complete, responses, bad_responses,
    coalesce(taken, 0) AS pages, coalesce(held, 0)::BIGINT AS records
FROM tried LEFT JOIN received USING (pull_id)
