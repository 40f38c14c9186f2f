-- One row per record and study field, telling whether its observed value is missing.
SELECT record, site AS dataset, diseased, field_name, coalesce(text, '') IN ('', 'NA') AS missing
FROM (
    SELECT COLUMNS(*)::TEXT, row_number() OVER () AS record, dataset AS site, has_heart_disease = 1 AS diseased
    FROM (${observed_patients})
) UNPIVOT INCLUDE NULLS (text FOR field_name IN (${study_fields}))
