-- The relation "observed", filled from the one-row relation "means" and scored.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(trestbps, (SELECT trestbps FROM means)) AS trestbps,
        coalesce(chol, (SELECT chol FROM means)) AS chol,
        coalesce(thalch, (SELECT thalch FROM means)) AS thalch,
        coalesce(oldpeak, (SELECT oldpeak FROM means)) AS oldpeak,
        coalesce(nullif(slope, ''), 'unknown') AS slope,
        coalesce(nullif(thal, ''), 'unknown') AS thal,
        coalesce(ca, -1) AS ca
    )
    FROM observed
)
SELECT
    *,
    IF(cp = 'asymptomatic', 2, 0) + IF(age >= 55, 1, 0) + IF(sex = 'Male', 1, 0) + IF(trestbps >= 140, 1, 0)
        + IF(chol >= 240, 1, 0) + IF(fbs, 1, 0) + IF(exang, 1, 0) + IF(oldpeak >= 2, 1, 0) AS risk_score,
    CASE WHEN risk_score <= 2 THEN 'Low' WHEN risk_score <= 4 THEN 'Medium' ELSE 'High' END AS risk_level,
    CASE num WHEN 0 THEN 'None' WHEN 1 THEN 'Mild' WHEN 2 THEN 'Moderate' ELSE 'Severe' END AS severity
FROM filled
