SELECT
    dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY max(risk_score) DESC, id)::INT AS rank,
    id,
    max(risk_score) AS risk_score,
    max_by(risk_level, risk_score) AS risk_level
FROM (${stratify_patients})
WHERE num = 0 AND id IS NOT NULL
GROUP BY dataset, id
QUALIFY rank <= 20
