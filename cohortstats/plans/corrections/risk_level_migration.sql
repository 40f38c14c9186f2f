WITH before AS (
    SELECT id, max_by(risk_level, risk_score) AS level FROM (${stratify_patients}) WHERE id IS NOT NULL GROUP BY id
), after AS (
    WITH raw AS (${merge_patient_changes})
    SELECT id, max_by(risk_level, risk_score) AS level FROM (${self_scored_values}) WHERE id IS NOT NULL GROUP BY id
)
SELECT
    coalesce(before.level, 'Absent') AS level_before, coalesce(after.level, 'Absent') AS level_after,
    count(*) AS patient_count
FROM before FULL JOIN after USING (id)
GROUP BY ALL
