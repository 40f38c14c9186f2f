WITH sorted AS (
    SELECT variable, has_heart_disease, count(*) AS n, list(value ORDER BY value) AS v
    FROM (${observed_readings})
    GROUP BY ALL
)
SELECT
    variable, has_heart_disease, n, v[(5 * n + 99) // 100] AS p05, v[(25 * n + 99) // 100] AS p25,
    v[(50 * n + 99) // 100] AS p50, v[(75 * n + 99) // 100] AS p75, v[(95 * n + 99) // 100] AS p95
FROM sorted
