WITH baseline AS (${observed_readings}),
cuts AS (
    SELECT variable, list_distinct([v[(tenth * len(v) + 9) // 10] FOR tenth IN range(1, 10)]) AS points
    FROM (SELECT variable, list(value ORDER BY value) AS v FROM baseline GROUP BY variable)
), exams AS (
    SELECT date_trunc('month', exam_time AT TIME ZONE 'UTC')::DATE AS month_start, variable, value
    FROM (${observed_exams}) UNPIVOT (value FOR variable IN (age, trestbps, chol, thalch, oldpeak))
    WHERE exam_time IS NOT NULL
), counts AS (
    SELECT month_start, variable, len([point FOR point IN points IF point < value]) AS bin, count(*) AS rows
    FROM (FROM exams UNION ALL SELECT NULL, variable, value FROM baseline) JOIN cuts USING (variable)
    GROUP BY ALL
), shares AS (
    SELECT grid.*, (coalesce(rows, 0) + 0.5) / (n + 0.5 * bins) AS share
    FROM (
        SELECT month_start, variable, n, len(points) + 1 AS bins, unnest(range(len(points) + 1)) AS bin
        FROM (SELECT month_start, variable, sum(rows)::BIGINT AS n FROM counts GROUP BY ALL) JOIN cuts USING (variable)
    ) AS grid
    LEFT JOIN counts
        ON counts.month_start IS NOT DISTINCT FROM grid.month_start
        AND counts.variable = grid.variable
        AND counts.bin = grid.bin
)
SELECT a.month_start, variable, a.n, sum((a.share - e.share) * ln(a.share / e.share)) AS psi
FROM shares AS a JOIN shares AS e USING (variable, bin)
WHERE a.month_start IS NOT NULL AND e.month_start IS NULL
GROUP BY ALL
