WITH raw AS (${merge_patient_changes})
SELECT
    dataset, count(*) AS total_count, count(change_id) AS changed_count,
    count(*) FILTER (num > 0) AS disease_count, avg(chol) AS avg_cholesterol
FROM (${observed_values})
GROUP BY dataset
