WITH received AS (FROM patient_changes)
FROM (${merged_records})
