SELECT risk_level, ${disease_counts}, round(100 * disease_count / total_count, 2) AS disease_rate_pct
FROM (${stratify_patients})
GROUP BY risk_level
ORDER BY min(risk_score)
