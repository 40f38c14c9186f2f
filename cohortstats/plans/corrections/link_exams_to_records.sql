WITH changes AS (WITH given AS (FROM patient_changes) FROM (${scored_by_study})),
originals AS (WITH given AS (${deduplicate_patients}) FROM (${scored_by_study})),
linked AS (
    SELECT
        exam.exam_id, exam.id, exam.risk_score, exam.num, change.change_id,
        CASE WHEN exam.id IS NULL OR exam.exam_time IS NULL THEN 'unlinkable' WHEN change.is_delete THEN 'withdrawn'
             WHEN change.id IS NOT NULL THEN 'changed' WHEN original.id IS NOT NULL THEN 'original'
             ELSE 'unknown' END AS status,
        CASE status WHEN 'changed' THEN change.risk_score WHEN 'original' THEN original.risk_score END AS record_score,
        IF(status = 'changed', change.num, original.num) AS record_num
    FROM (${score_exams}) AS exam
    LEFT JOIN changes AS change ON change.id = exam.id AND change.changed_at <= exam.exam_time
    LEFT JOIN originals AS original ON original.id = exam.id
    QUALIFY row_number() OVER (PARTITION BY exam.exam_id ORDER BY change.changed_at DESC, change.change_id DESC) = 1
)
SELECT
    exam_id, id, status, change_id, risk_score,
    record_score AS record_risk_score,
    IF(record_score IS NULL, NULL, (record_num = 0 AND num > 0) IS TRUE) AS newly_diseased
FROM linked
