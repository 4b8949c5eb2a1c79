WITH records AS (
    SELECT *, row_number() OVER (PARTITION BY dba ORDER BY inspection_date DESC, row_id DESC) AS recency
    FROM stripped_records
    WHERE dba IS NOT NULL AND inspection_date IS NOT NULL
), totals AS (
    SELECT dba, count(*) AS num_records, 0.6 * arg_min(score,
        recency) + 0.4 * avg(score) AS score FROM records GROUP BY dba
), modes AS (
    SELECT dba, feature, value
    FROM records UNPIVOT (value FOR feature IN (action, boro, cuisine_description))
    WHERE recency <= 10
    GROUP BY dba, feature, value
    QUALIFY row_number() OVER (PARTITION BY dba, feature ORDER BY count(*) DESC, value) = 1
), texts AS (
    SELECT * FROM modes PIVOT (first(value) FOR feature IN ('action', 'boro', 'cuisine_description'))
)
SELECT * FROM totals LEFT JOIN texts USING (dba)
