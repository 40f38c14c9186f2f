SELECT
    id, dataset, variable, value,
    quantile_disc(value, 0.25) OVER site AS q1,
    quantile_disc(value, 0.75) OVER site AS q3,
    IF(value < q1, 'low', 'high') AS side
FROM (${observed_readings})
WINDOW site AS (PARTITION BY dataset, variable)
QUALIFY count(*) OVER site >= 20 AND greatest(q1 - value, value - q3) - 3 * (q3 - q1) > 0.000001
