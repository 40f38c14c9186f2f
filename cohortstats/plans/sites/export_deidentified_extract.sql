WITH people AS (
    WITH given AS (${deduplicate_patients})
    SELECT *, coalesce(health_region, 'unregistered') AS region
    FROM (${scored_by_study}) LEFT JOIN sites USING (dataset)
), by_site AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, age_group, sex) >= 10 AS at_site FROM people
), by_region AS (
    SELECT *, at_site OR count(*) OVER (PARTITION BY at_site, region, age_group, sex) >= 10 AS placed FROM by_site
)
SELECT
    CASE WHEN at_site THEN 'site' WHEN placed THEN 'region' ELSE 'study' END AS level,
    CASE WHEN at_site THEN dataset WHEN placed THEN region END AS place,
    age_group, sex, cp, trestbps, chol, fbs, restecg, thalch, exang, oldpeak, slope, ca, thal,
    has_heart_disease, risk_score, risk_level, severity
FROM by_region
QUALIFY placed OR count(*) OVER (PARTITION BY placed, age_group, sex) >= 10
