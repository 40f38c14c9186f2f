SELECT
    ['site', 'network', 'region', 'all'][bit_count(grouping(health_region, network, dataset)) + 1] AS level,
    health_region, network, dataset,
    count(risk_level) AS total_count,
    count(*) FILTER (has_heart_disease = 1) AS disease_count,
    count(*) FILTER (risk_level = 'High') AS high_risk_count,
    100 * disease_count / nullif(total_count, 0) AS disease_rate_pct
FROM (
    SELECT dataset, coalesce(health_region, 'unregistered') AS health_region, network, has_heart_disease, risk_level
    FROM (${stratify_patients}) FULL JOIN sites USING (dataset)
)
GROUP BY ROLLUP (health_region, network, dataset)
