SELECT 1 AS release, * FROM full_lookups
UNION ALL
SELECT 2, * FROM full_lookups(merge_inspection_updates)
