WITH steps AS (
    SELECT
        id, lag(risk_level) OVER in_order AS from_level, risk_level AS to_level,
        (epoch_us(exam_time) - epoch_us(lag(exam_time) OVER in_order)) / 86400e6 AS days
    FROM (${score_exams})
    WHERE id IS NOT NULL AND exam_time IS NOT NULL
    WINDOW in_order AS (PARTITION BY id ORDER BY exam_time, exam_id)
)
SELECT from_level, to_level, count(*) AS transition_count, count(DISTINCT id) AS patient_count, avg(days) AS avg_days
FROM steps
WHERE from_level IS NOT NULL
GROUP BY ALL
