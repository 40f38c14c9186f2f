WITH layout AS (
    SELECT
        column_name,
        row_number() OVER ()::INT AS position,
        CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE patients)
), cells AS (
    FROM (SELECT COLUMNS(*)::TEXT FROM patients) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT
        layout.*, text, cells.column_name AS cell,
        IF(data_type <> 'string' AND isfinite(TRY_CAST(text AS DOUBLE)), TRY_CAST(text AS DOUBLE), NULL) AS value
    FROM layout LEFT JOIN cells USING (column_name)
)
SELECT
    column_name, position, data_type,
    count(cell) AS row_count,
    count(cell) FILTER (coalesce(text, '') IN ('', 'NA')) AS missing_count,
    round(100 * count(cell) FILTER (coalesce(text, '') = '') / nullif(count(cell), 0), 2) AS missing_pct,
    IF(data_type = 'string', NULL, count(value)) AS value_count,
    avg(value) AS mean, stddev_samp(value) AS std_dev, min(value) AS min, max(value) AS max
FROM typed
GROUP BY column_name, position, data_type
