WITH by_grade AS (
    SELECT row_id, score AS given,
        CASE grade
            WHEN 'A' THEN (SELECT median(score) FROM known_scores WHERE score >= 0 AND score < 14)
            WHEN 'B' THEN (SELECT median(score) FROM known_scores WHERE score >= 14 AND score < 27)
            WHEN 'C' THEN (SELECT median(score) FROM known_scores WHERE score >= 27)
        END AS band,
        CASE WHEN grade IS NULL OR grade IN ('N', 'Z', 'P') THEN (SELECT median(score) FROM known_scores) END AS overall
    FROM known_scores
)
SELECT row_id,
    coalesce(given, band, overall, (SELECT median(coalesce(given, band, overall)) FROM by_grade)) AS score,
    CASE WHEN given IS NOT NULL THEN 'given' WHEN band IS NOT NULL THEN 'band'
        WHEN overall IS NOT NULL THEN 'overall' ELSE 'rest' END AS origin
FROM by_grade
