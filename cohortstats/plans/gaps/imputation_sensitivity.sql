WITH readings AS (
    SELECT 'mean_fill' AS part, variable, has_heart_disease, value FROM (${cleaned_readings})
    UNION ALL
    SELECT 'available', variable, has_heart_disease, value FROM (${observed_readings})
    UNION ALL
    SELECT 'complete_case', variable, has_heart_disease, value
    FROM (FROM (${observed_patients}) WHERE age + trestbps + chol + thalch + oldpeak IS NOT NULL)
    UNPIVOT (value FOR variable IN (trestbps, chol, thalch, oldpeak))
), samples AS (
    FROM (SELECT variable, unnest(['mean_fill', 'available', 'complete_case']) AS part FROM (${measurements}))
    LEFT JOIN readings USING (variable, part)
    WHERE variable <> 'age'
), spreads AS (
    SELECT variable, part, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std_dev
    FROM samples
    GROUP BY ALL
)
SELECT variable, part AS method, n, mean, std_dev, round(t, 4) AS t_statistic, round(p, 6) AS p_value
FROM spreads JOIN (${pooled_t_tests}) USING (variable, part)
