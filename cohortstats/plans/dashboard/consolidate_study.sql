WITH offers AS (
    SELECT 'change' AS source, 1 AS precedence, is_delete, id, COLUMNS(* EXCLUDE (is_delete, id))::TEXT
    FROM (
        SELECT is_delete, id, ${study_fields}, note FROM patient_changes
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    UNION ALL
    SELECT 'upload', 2, false, whole_id, ${study_fields}, note
    FROM (${upload_records})
    JOIN (SELECT file_id, line_no FROM (${ingest_uploads_validated}) WHERE status = 'accepted') USING (file_id, line_no)
    JOIN upload_lines USING (file_id, line_no)
    QUALIFY row_number() OVER (PARTITION BY whole_id ORDER BY uploaded_at DESC, file_id DESC, line_no DESC) = 1
    UNION ALL
    SELECT 'study', 3, false, id, COLUMNS(* EXCLUDE (id, row_count, version_count))::TEXT FROM (${deduplicate_patients})
), raw AS (
    FROM offers QUALIFY row_number() OVER (PARTITION BY id ORDER BY precedence) = 1 AND NOT is_delete
)
SELECT id, source, ${study_fields}, note, has_heart_disease, age_group, risk_score, risk_level, severity
FROM (${self_scored_values})
