WITH readings AS (
    FROM (${observed_exams}) UNPIVOT INCLUDE NULLS (value FOR variable IN (trestbps, chol, thalch, oldpeak))
), carried AS (
    SELECT
        exam_id, id, variable, value,
        epoch_us(exam_time) - epoch_us(max(exam_time) FILTER (value IS NOT NULL) OVER in_order) AS waited,
        coalesce(value, IF(id IS NOT NULL AND waited <= 180 * 86400e6, last(value IGNORE NULLS) OVER in_order, NULL))
            AS filled
    FROM readings
    WINDOW in_order AS (PARTITION BY id, variable ORDER BY exam_time NULLS LAST, exam_id)
)
SELECT
    exam_id,
    id,
    max(filled) FILTER (variable = 'trestbps') AS trestbps,
    max(filled) FILTER (variable = 'chol') AS chol,
    max(filled) FILTER (variable = 'thalch') AS thalch,
    max(filled) FILTER (variable = 'oldpeak') AS oldpeak,
    (count(filled) - count(value))::INT AS carried_count
FROM carried
GROUP BY exam_id, id
