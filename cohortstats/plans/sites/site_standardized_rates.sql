WITH records AS (
    SELECT *, avg(has_heart_disease) OVER (PARTITION BY age_group, sex) AS p FROM (${observed_patients})
)
SELECT
    dataset, ${disease_counts}, sum(p) AS expected_count,
    disease_count / nullif(expected_count, 0) AS standardized_ratio,
    round((disease_count - expected_count) / nullif(sqrt(sum(p * (1 - p))), 0), 4) AS z_score
FROM records
GROUP BY dataset
