WITH fragments AS (
    SELECT trim(dba_input, $white_space) AS fragment, count(*) AS num_requests
    FROM lookup_requests
    WHERE NOT found AND length(fragment) >= 4
    GROUP BY fragment
), listed AS MATERIALIZED (
    SELECT dba, upper(replace(dba, 'ß', 'SS')) AS form FROM served_names
)
SELECT fragment, num_requests, count(dba) AS num_names,
    coalesce((list(dba ORDER BY dba) FILTER (dba IS NOT NULL))[:5], []) AS names
FROM fragments LEFT JOIN listed ON contains(form, fragment)
GROUP BY fragment, num_requests
