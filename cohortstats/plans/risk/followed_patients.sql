-- Everyone whose first graded exam is healthy, with the microseconds to their diagnosis or last exam.
SELECT
    first(risk_level ORDER BY exam_time, exam_id) AS risk_level,
    bool_or(num > 0) AS event,
    epoch_us(coalesce(min(exam_time) FILTER (num > 0), max(exam_time))) - epoch_us(min(exam_time)) AS followed
FROM (${score_exams})
WHERE id IS NOT NULL AND exam_time IS NOT NULL AND num IS NOT NULL
GROUP BY id
HAVING first(num ORDER BY exam_time, exam_id) = 0
