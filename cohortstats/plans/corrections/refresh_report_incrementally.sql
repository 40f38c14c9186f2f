-- Each quarter is recomputed from scratch.
WITH dated AS (SELECT *, date_trunc('quarter', received_at AT TIME ZONE 'UTC')::DATE AS quarter FROM patient_changes)
SELECT quarter_start, report.*
FROM (SELECT DISTINCT quarter AS quarter_start FROM dated), LATERAL (
    WITH received AS (FROM dated WHERE quarter <= quarter_start), raw AS (${merged_records})
    SELECT risk_level, ${disease_counts}, avg(chol) AS avg_cholesterol FROM (${self_scored_values}) GROUP BY risk_level
) AS report
