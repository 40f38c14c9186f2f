WITH cells AS (
    SELECT column_name, text, line_no, regexp_full_match(text, '[+-]?\d+') AS whole
    FROM (${upload_records}) UNPIVOT INCLUDE NULLS (text FOR column_name IN (id, ${study_fields}, note))
)
SELECT
    column_name,
    position,
    CASE
        WHEN bool_and(whole AND TRY_CAST(text AS INT) IS NOT NULL) FILTER (text IS NOT NULL) THEN 'int'
        WHEN bool_and(whole AND TRY_CAST(text AS BIGINT) IS NOT NULL) FILTER (text IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, ${double_pattern})) THEN 'double'
        WHEN bool_and(lower(text) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(line_no) AS row_count,
    count(line_no) - count(text) AS null_count
FROM (SELECT column_name, row_number() OVER ()::INT AS position FROM (DESCRIBE patients))
LEFT JOIN cells USING (column_name)
GROUP BY column_name, position
