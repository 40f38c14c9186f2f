SELECT
    dataset, field_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
    100 * missing_count / row_count AS missing_pct,
    100 * sum(missing_count) OVER everywhere / sum(row_count) OVER everywhere AS overall_missing_pct
FROM (${field_gaps})
WHERE field_name <> 'dataset'
GROUP BY dataset, field_name
WINDOW everywhere AS (PARTITION BY field_name)
