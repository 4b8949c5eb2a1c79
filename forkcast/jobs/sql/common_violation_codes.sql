WITH records AS (
    SELECT boro, year(inspection_date)::INT AS inspection_year, camis, violation_code,
        count(DISTINCT camis) OVER (PARTITION BY boro, inspection_year) AS all_restaurants
    FROM stripped_records
    WHERE camis IS NOT NULL AND boro IS NOT NULL AND inspection_date IS NOT NULL
)
SELECT boro, inspection_year,
    (row_number() OVER (PARTITION BY boro, inspection_year
        ORDER BY count(DISTINCT camis) DESC, violation_code))::INT AS rank,
    violation_code, count(DISTINCT camis) AS num_restaurants, count(*) AS num_records,
    count(DISTINCT camis) / all_restaurants AS reach
FROM records
WHERE violation_code NOT IN ('', 'nan', 'NaN')
GROUP BY boro, inspection_year, violation_code, all_restaurants
QUALIFY rank <= 10
