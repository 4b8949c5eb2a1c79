SELECT row_id, camis, inspection_date,
    row_number() OVER (ORDER BY inspection_date, row_id) AS time_position,
    row_number() OVER (ORDER BY camis, inspection_date, row_id) AS restaurant_position
FROM clean_inspections
