-- Each production name's first new record after the snapshot, which the backtest holds its prediction against.
SELECT dba, row_id, coalesce(critical_flag = 'Critical', false)::INT AS label
FROM stripped_records(merge_inspection_updates) AS added
WHERE row_id NOT IN (SELECT row_id FROM inspections)
    AND inspection_date > (SELECT max(inspection_date) FROM build_features_deployed WHERE dba = added.dba)
QUALIFY row_number() OVER (PARTITION BY dba ORDER BY inspection_date, row_id) = 1
