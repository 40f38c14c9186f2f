WITH raw AS (${upload_records})
SELECT
    file_id, count(*) AS record_count, count(*) FILTER (num > 0) AS disease_count,
    count(*) - count(chol) AS missing_chol_count
FROM (${observed_values})
GROUP BY file_id
