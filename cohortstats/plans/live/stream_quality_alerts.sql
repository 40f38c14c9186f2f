SELECT
    dataset,
    date_trunc('week', received_at AT TIME ZONE 'UTC')::DATE AS week_start,
    count(*) AS exam_count,
    count(*) - count(trestbps) AS missing_trestbps,
    count(*) - count(chol) AS missing_chol,
    count(*) - count(thalch) AS missing_thalch,
    exam_count >= 3 AND missing_trestbps > exam_count / 2 AS alert
FROM (${observed_exams})
GROUP BY dataset, week_start
