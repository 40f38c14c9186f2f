SELECT
    age_group, ${disease_counts}, round(100 * disease_count / total_count, 2) AS disease_rate_pct,
    round(avg(risk_score), 2) AS avg_risk_score
FROM (${stratify_patients})
GROUP BY age_group
ORDER BY age_group
