SELECT row_id, label, count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM design_matrix
WHERE split = 'train'
