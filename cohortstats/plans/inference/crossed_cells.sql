-- Every cell of each table in the relation "pairs" (part, variable, a, b), empty cells included.
WITH complete AS (FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL),
row_totals AS (SELECT (part, variable) AS key, part, variable, a, count(*) AS row_total FROM complete GROUP BY ALL),
column_totals AS (SELECT (part, variable) AS key, b, count(*) AS column_total FROM complete GROUP BY ALL),
sizes AS (SELECT (part, variable) AS key, count(*) AS n FROM complete GROUP BY ALL),
occupied AS (SELECT (part, variable) AS key, a, b, count(*) AS rows FROM complete GROUP BY ALL)
SELECT part, variable, a, b, n, coalesce(rows, 0) AS observed, row_total * column_total / n AS expected
FROM row_totals
JOIN column_totals USING (key)
JOIN sizes USING (key)
LEFT JOIN occupied USING (key, a, b)
