WITH cells AS (
    SELECT column_name, text, TRY_CAST(regexp_replace(text, '([\d.])[dDfF]', '\1') AS DOUBLE) AS number
    FROM (${upload_records}) UNPIVOT INCLUDE NULLS (text FOR column_name IN (id, ${study_fields}, note))
), typed AS (
    SELECT
        layout.*, text, cells.column_name AS cell,
        inferred_type IN ('int', 'bigint', 'double') AS summarised,
        IF(summarised AND isfinite(number), number, NULL) AS value
    FROM (${load_csv_uploads}) AS layout LEFT JOIN cells USING (column_name)
)
SELECT
    column_name, position, inferred_type AS data_type, row_count,
    count(cell) FILTER (coalesce(text, 'NA') = 'NA') AS missing_count,
    round(100 * count(cell) FILTER (text IS NULL) / nullif(row_count, 0), 2) AS missing_pct,
    IF(summarised, count(value), NULL) AS value_count,
    avg(value) AS mean, stddev_samp(value) AS std_dev, min(value) AS min, max(value) AS max
FROM typed
GROUP BY column_name, position, inferred_type, row_count, summarised
