-- The correlation "r" of every variable with every other, a null counting as 0.
WITH variables AS (
    SELECT
        unnest(['age', 'trestbps', 'chol', 'thalch', 'oldpeak', 'has_heart_disease']) AS name,
        unnest(range(1, 7)) AS place
), records AS (
    SELECT [age, trestbps, chol, thalch, oldpeak, has_heart_disease] AS v FROM (${stratify_patients})
), pairs AS (
    SELECT a.name AS variable, b.name AS other, coalesce(v[a.place], 0) AS x, coalesce(v[b.place], 0) AS y
    FROM variables AS a
    JOIN variables AS b ON true
    LEFT JOIN records ON true
)
SELECT variable, other, ${pearson} AS r FROM pairs GROUP BY ALL
