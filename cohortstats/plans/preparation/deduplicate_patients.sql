WITH versions AS (SELECT *, count(*) AS copies FROM patients WHERE id IS NOT NULL GROUP BY ALL)
SELECT
    * EXCLUDE (copies, known),
    sum(copies) OVER (PARTITION BY id)::BIGINT AS row_count,
    count(*) OVER (PARTITION BY id) AS version_count
FROM (SELECT *, list_count(list_value(UNPACK(COLUMNS(*)::TEXT))) AS known FROM versions)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY known DESC, ${study_fields}, note) = 1
