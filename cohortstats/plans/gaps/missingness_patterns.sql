WITH layout AS (SELECT column_name AS field_name, row_number() OVER () AS position FROM (DESCRIBE patients)),
records AS (
    SELECT
        record, dataset, diseased,
        coalesce(string_agg(field_name, ',' ORDER BY position) FILTER (missing), 'complete') AS pattern,
        (count(*) FILTER (missing))::INT AS missing_fields
    FROM (${field_gaps}) JOIN layout USING (field_name)
    GROUP BY ALL
)
SELECT
    pattern, missing_fields, count(*) AS row_count, count(*) FILTER (diseased) AS disease_count,
    count(DISTINCT dataset) AS site_count
FROM records
GROUP BY ALL
