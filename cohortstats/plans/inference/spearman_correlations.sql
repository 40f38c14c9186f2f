WITH variables AS (
    SELECT
        unnest(['age', 'trestbps', 'chol', 'thalch', 'oldpeak', 'has_heart_disease']) AS name,
        unnest(range(1, 7)) AS place
), complete AS MATERIALIZED (
    SELECT row_number() OVER () AS record, [age, trestbps, chol, thalch, oldpeak, has_heart_disease] AS v
    FROM (${observed_patients})
    WHERE age + trestbps + chol + thalch + oldpeak IS NOT NULL
), ranks AS (
    SELECT
        record,
        name,
        rank() OVER (PARTITION BY name ORDER BY v[place]) + (count(*) OVER (PARTITION BY name, v[place]) - 1) / 2 AS r
    FROM complete, variables
), pairs AS (
    SELECT a.name AS variable_a, b.name AS variable_b, first.r AS x, second.r AS y
    FROM variables AS a
    JOIN variables AS b ON a.place < b.place
    LEFT JOIN ranks AS first ON first.name = a.name
    LEFT JOIN ranks AS second ON second.name = b.name AND second.record = first.record
)
SELECT variable_a, variable_b, count(x) AS n, round(${pearson}, 4) AS rho FROM pairs GROUP BY ALL
