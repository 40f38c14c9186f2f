SELECT
    variable,
    count(value) AS observed_count,
    (SELECT count(*) FROM patients) - count(value) AS missing_count,
    round(avg(value)::DECIMAL(38, 10), 1)::DOUBLE AS fill_value
FROM unnest(['trestbps', 'chol', 'thalch', 'oldpeak']) AS variables(variable)
LEFT JOIN (${observed_readings}) USING (variable)
GROUP BY variable
