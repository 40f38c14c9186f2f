SELECT
    coalesce(nullif(concat_ws(
        ',',
        IF(grouping(dataset) = 0, 'dataset', NULL), IF(grouping(age_group) = 0, 'age_group', NULL),
        IF(grouping(sex) = 0, 'sex', NULL), IF(grouping(risk_level) = 0, 'risk_level', NULL)
    ), ''), 'all') AS grouped_by,
    dataset, age_group, sex, risk_level,
    count(*) AS total_count,
    count(DISTINCT id) AS patient_count,
    count(*) FILTER (has_heart_disease = 1) AS disease_count,
    100 * disease_count / total_count AS disease_rate_pct,
    avg(risk_score) AS avg_risk_score
FROM (${stratify_patients})
GROUP BY CUBE (dataset, age_group, sex, risk_level)
HAVING count(*) > 0
