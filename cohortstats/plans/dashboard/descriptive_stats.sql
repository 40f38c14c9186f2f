SELECT
    variable, round(avg(value), 2) AS mean, round(stddev_samp(value), 2) AS std_dev,
    round(var_samp(value), 2) AS variance, round(min(value), 2) AS min, round(max(value), 2) AS max
FROM (${measurements})
LEFT JOIN (${cleaned_readings}) USING (variable)
GROUP BY variable
