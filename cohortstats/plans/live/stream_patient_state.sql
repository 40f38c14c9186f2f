SELECT
    id,
    count(*) AS exam_count,
    last(exam_id ORDER BY exam_time, exam_id) AS latest_exam_id,
    max(exam_time) AS latest_exam_time,
    last(risk_score ORDER BY exam_time, exam_id) AS latest_risk_score,
    max(risk_score) AS peak_risk_score,
    min(exam_time) FILTER (risk_level = 'High') AS first_high_time
FROM (${score_exams})
WHERE id IS NOT NULL AND exam_time IS NOT NULL
GROUP BY id
