WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS record FROM patients),
stages AS (
    SELECT 'raw' AS stage, COLUMNS(*)::TEXT FROM raw
    UNION ALL BY NAME SELECT 'observed' AS stage, COLUMNS(*)::TEXT FROM (${observed_values})
    UNION ALL BY NAME SELECT 'final' AS stage, COLUMNS(*)::TEXT FROM (${self_scored_values})
), cells AS (
    SELECT
        record,
        field_name,
        max(text) FILTER (stage = 'raw') AS before,
        max(text) FILTER (stage = 'observed') AS seen,
        max(text) FILTER (stage = 'final') AS after
    FROM stages UNPIVOT INCLUDE NULLS (text FOR field_name IN (${study_fields}))
    GROUP BY ALL
)
SELECT
    field_name,
    count(record) FILTER (before IS NULL) AS raw_null_count,
    count(record) FILTER (before IS NOT NULL AND seen IS NULL) AS dropped_count,
    count(record) FILTER (field_name IN ('sex', 'dataset', 'cp', 'restecg', 'slope', 'thal') AND before <> seen)
        AS trimmed_count,
    count(record) FILTER (seen IS DISTINCT FROM after) AS filled_count,
    count(record) FILTER (after IS NULL) AS final_null_count
FROM (SELECT column_name AS field_name FROM (DESCRIBE SELECT ${study_fields} FROM patients))
LEFT JOIN cells USING (field_name)
GROUP BY field_name
