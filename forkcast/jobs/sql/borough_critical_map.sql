WITH counts AS (
    SELECT boro, count(*) FILTER (critical_flag = 'Critical') AS critical_rows
    FROM build_features_exploratory GROUP BY boro
), shaded AS (
    SELECT *, min(critical_rows) OVER () AS least, max(critical_rows) OVER () AS most,
        coalesce((critical_rows - least) / nullif(most - least, 0), 0) AS shade
    FROM counts
)
SELECT boro_name, critical_rows, shade, geometry FROM borough_shapes LEFT JOIN shaded ON boro = boro_name
