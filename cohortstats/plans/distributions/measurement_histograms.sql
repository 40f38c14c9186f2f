WITH widths(variable, width) AS (VALUES ('age', 5), ('trestbps', 10), ('chol', 20), ('thalch', 10), ('oldpeak', 0.5))
SELECT
    variable,
    floor(value / width) * width AS bin_start,
    count(*) AS row_count,
    count(*) FILTER (has_heart_disease = 1) AS disease_count,
    sum(row_count) OVER (PARTITION BY variable ORDER BY bin_start) / sum(row_count) OVER (PARTITION BY variable)
        AS cumulative_share
FROM (${observed_readings}) JOIN widths USING (variable)
GROUP BY variable, bin_start
