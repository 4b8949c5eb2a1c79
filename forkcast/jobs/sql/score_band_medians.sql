SELECT 'A' AS band, median(score) AS median FROM known_scores WHERE score >= 0 AND score < 14
UNION ALL
SELECT 'B', median(score) FROM known_scores WHERE score >= 14 AND score < 27
UNION ALL
SELECT 'C', median(score) FROM known_scores WHERE score >= 27
UNION ALL
SELECT 'overall', median(score) FROM known_scores
