WITH raw AS (FROM (${upload_records}))
SELECT whole_id AS id, ${study_fields}, note FROM (${self_scored_values})
