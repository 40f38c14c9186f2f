WITH raw AS (FROM patients)
FROM (${observed_values})
