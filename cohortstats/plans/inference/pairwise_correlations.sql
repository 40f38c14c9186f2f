WITH variables AS (
    SELECT unnest(['age', 'trestbps', 'chol', 'thalch', 'oldpeak', 'ca', 'num']) AS name, unnest(range(1, 8)) AS place
), records AS (
    SELECT [age, trestbps, chol, thalch, oldpeak, ca, num] AS v FROM (${observed_patients})
), pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b, v[a.place] AS x, v[b.place] AS y
    FROM variables AS a
    JOIN variables AS b ON a.place < b.place
    LEFT JOIN records ON v[a.place] + v[b.place] IS NOT NULL
)
SELECT variable_a, variable_b, count(x) AS pair_count, round(${pearson}, 4) AS correlation FROM pairs GROUP BY ALL
