SELECT
    has_heart_disease, count(*) AS count, round(avg(age), 2) AS avg_age, round(avg(trestbps), 2) AS avg_bp,
    round(avg(chol), 2) AS avg_cholesterol, round(avg(thalch), 2) AS avg_max_hr,
    round(avg(oldpeak), 2) AS avg_st_depression, IF(has_heart_disease = 1, 'Heart Disease', 'No Disease') AS "group"
FROM (${stratify_patients})
GROUP BY has_heart_disease
