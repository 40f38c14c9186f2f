WITH records AS MATERIALIZED (
    SELECT COLUMNS(* EXCLUDE (has_heart_disease))::TEXT, has_heart_disease, row_number() OVER () AS record
    FROM (${stratify_patients})
), earned AS (
    SELECT record, scheme, sum(points) AS points
    FROM records UNPIVOT (text FOR field_name IN (${study_fields}))
    JOIN score_rules USING (field_name)
    WHERE IF(
        field_name IN ('age', 'trestbps', 'chol', 'thalch', 'oldpeak', 'ca', 'num'),
        (TRY_CAST(text AS DOUBLE) >= at_least) IS NOT FALSE AND (TRY_CAST(text AS DOUBLE) < below) IS NOT FALSE,
        text = equals_text
    )
    GROUP BY ALL
)
SELECT
    scheme, coalesce(points, 0)::BIGINT AS score, ${disease_counts},
    100 * disease_count / total_count AS disease_rate_pct
FROM (SELECT record, has_heart_disease, unnest((SELECT list(DISTINCT scheme) FROM score_rules)) AS scheme FROM records)
LEFT JOIN earned USING (record, scheme)
GROUP BY scheme, score
