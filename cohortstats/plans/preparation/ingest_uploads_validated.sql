WITH judged AS (
    SELECT
        *,
        ['age', 'trestbps', 'chol', 'thalch', 'oldpeak', 'ca', 'num'][list_position([
            trim(text, ' ') NOT IN ('', 'NA')
                AND NOT (regexp_full_match(text, ${decimal_pattern}) AND isfinite(TRY_CAST(text AS DOUBLE)) IS TRUE)
            FOR text IN [age, trestbps, chol, thalch, oldpeak, ca, num]
        ], true)] AS unreadable
    FROM (${upload_records})
)
SELECT
    file_id,
    line_no,
    CASE WHEN field_count <> 17 THEN 'field_count' WHEN whole_id IS NULL THEN 'bad_id'
         WHEN unreadable IS NOT NULL THEN 'bad_number' ELSE 'accepted' END AS status,
    IF(status = 'bad_number', unreadable, NULL) AS bad_field,
    IF(status = 'accepted', whole_id, NULL) AS id
FROM judged
