WITH factors AS (
    SELECT
        unnest(['age', 'sex', 'cp', 'trestbps', 'chol', 'fbs', 'exang', 'oldpeak']) AS factor,
        unnest(range(1, 9)) AS place
), exposures AS (
    SELECT
        factor, dataset, has_heart_disease = 1 AS ill,
        [age >= 55, sex = 'Male', cp = 'asymptomatic', trestbps >= 140, chol >= 240, fbs, exang, oldpeak >= 2][place]
            IS TRUE AS exposed
    FROM factors LEFT JOIN (${stratify_patients}) ON true
), per_site AS (
    SELECT
        factor, dataset, count(*) AS n,
        count(*) FILTER (exposed AND ill) AS a, count(*) FILTER (exposed AND NOT ill) AS b,
        count(*) FILTER (NOT exposed AND ill) AS c, count(*) FILTER (NOT exposed AND NOT ill) AS d
    FROM exposures
    GROUP BY ALL
), tables AS (
    SELECT factor, sum(COLUMNS('^[abcd]$'))::BIGINT, sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted
    FROM per_site
    GROUP BY factor
)
SELECT
    factor, a AS exposed_cases, b AS exposed_controls, c AS unexposed_cases, d AS unexposed_controls,
    IF(least(a, b, c, d) > 0, a * d / (b * c), NULL) AS odds_ratio,
    odds_ratio / exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_low,
    odds_ratio * exp(1.96 * sqrt(1 / a + 1 / b + 1 / c + 1 / d)) AS ci_high,
    adjusted AS site_adjusted_odds_ratio
FROM tables
