WITH readings AS (
    FROM (SELECT *, row_number() OVER () AS record FROM (${observed_patients}))
    UNPIVOT INCLUDE NULLS (value FOR variable IN (trestbps, chol, thalch))
), placed AS (
    SELECT
        record, id, age_group, sex, variable,
        rank() OVER (PARTITION BY age_group, sex, variable ORDER BY value NULLS LAST) - 1 AS smaller,
        count(*) OVER (PARTITION BY age_group, sex, variable, value) AS equal,
        count(value) OVER (PARTITION BY age_group, sex, variable) AS peers,
        IF(value IS NULL, NULL, 100 * (smaller + equal / 2) / peers) AS percentile
    FROM readings
)
SELECT
    id, age_group, sex,
    max(percentile) FILTER (variable = 'trestbps') AS trestbps_pct,
    max(percentile) FILTER (variable = 'chol') AS chol_pct,
    max(percentile) FILTER (variable = 'thalch') AS thalch_pct
FROM placed
GROUP BY record, id, age_group, sex
