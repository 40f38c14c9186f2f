WITH raw AS (SELECT DISTINCT * FROM exam_feed)
FROM (${observed_values})
