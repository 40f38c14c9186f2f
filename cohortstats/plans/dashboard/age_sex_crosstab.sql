SELECT age_group, sex, count(*) AS count, round(100 * sum(has_heart_disease) / count(*), 2) AS disease_rate_pct
FROM (${stratify_patients})
GROUP BY age_group, sex
ORDER BY age_group, sex NULLS FIRST
