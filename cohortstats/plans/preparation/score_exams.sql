WITH means AS (WITH observed AS (${observed_patients}) FROM (${fill_values})),
observed AS (${observed_exams})
SELECT
    exam_id, id, exam_time, received_at, ${study_fields},
    has_heart_disease, age_group, risk_score, risk_level, severity
FROM (${scored_values})
