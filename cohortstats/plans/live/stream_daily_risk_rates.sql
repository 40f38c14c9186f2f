SELECT
    (exam_time AT TIME ZONE 'UTC')::DATE AS exam_date,
    risk_level,
    count(*) FILTER (NOT late) AS total_count,
    count(*) FILTER (NOT late AND has_heart_disease = 1) AS disease_count,
    100 * disease_count / nullif(total_count, 0) AS disease_rate_pct,
    count(*) FILTER (late) AS late_count
FROM (SELECT *, epoch_us(received_at) - epoch_us(exam_time) > 168 * 3600e6 AS late FROM (${score_exams}))
WHERE exam_time IS NOT NULL
GROUP BY exam_date, risk_level
