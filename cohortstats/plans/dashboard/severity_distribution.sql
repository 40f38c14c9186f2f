SELECT
    severity, count(*) AS count, round(avg(age), 2) AS avg_age, round(avg(trestbps), 2) AS avg_bp,
    round(avg(chol), 2) AS avg_cholesterol
FROM (${stratify_patients})
GROUP BY severity
