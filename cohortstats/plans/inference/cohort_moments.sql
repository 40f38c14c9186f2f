SELECT variable, has_heart_disease, count(value) AS n, avg(value) AS mean, var_pop(value) AS variance_pop
FROM (SELECT variable, unnest([0, 1]) AS has_heart_disease FROM (${measurements}))
LEFT JOIN (${cleaned_readings}) USING (variable, has_heart_disease)
GROUP BY ALL
