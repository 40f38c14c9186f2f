WITH raw AS (FROM patients)
SELECT id, ${study_fields}, note, has_heart_disease, age_group, risk_score, risk_level, severity
FROM (${self_scored_values})
