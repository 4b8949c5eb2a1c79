-- Each record's score, if its text is a finite decimal number.
SELECT row_id, grade,
    CASE WHEN regexp_full_match(score, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        AND isfinite(TRY_CAST(score AS DOUBLE)) THEN TRY_CAST(score AS DOUBLE) END AS score
FROM inspections
