WITH cells AS (
    SELECT
        site, field_name, text,
        IF(regexp_full_match(text, ${decimal_pattern}), TRY_CAST(text AS DOUBLE), NULL) AS number
    FROM (SELECT trim(COLUMNS(*)::TEXT, ' '), trim(dataset, ' ') AS site FROM patients)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (${study_fields}))
), judged AS (
    SELECT
        site AS dataset,
        field_name,
        CASE
            WHEN coalesce(text, '') IN ('', 'NA') THEN IF(is_required, 'missing', NULL)
            WHEN coalesce(min_value, max_value) IS NOT NULL AND isfinite(number) IS NOT TRUE THEN 'not_a_number'
            WHEN number < min_value OR number > max_value THEN 'out_of_range'
            WHEN column_type = 'VARCHAR' AND NOT list_contains(allowed, text) THEN 'not_allowed'
        END AS violation
    FROM cells
    JOIN field_rules USING (field_name)
    JOIN (DESCRIBE patients) ON column_name = field_name
)
SELECT *, count(*) AS row_count FROM judged WHERE violation IS NOT NULL GROUP BY ALL
