WITH pairs AS (SELECT 0 AS part, * FROM (${tested_categories}))
SELECT variable, a AS category, b AS has_heart_disease, observed, expected FROM (${crossed_cells})
