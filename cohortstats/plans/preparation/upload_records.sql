-- Every record of the uploads, split into text fields.
WITH split AS (
    SELECT
        file_id,
        line_no,
        [
            nullif(IF(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS f
    FROM upload_lines
    WHERE line_no <> 1 AND regexp_matches(line_text, '[^\x00-\x20]')
)
SELECT
    file_id, line_no, len(f) AS field_count,
    IF(regexp_full_match(f[1], ' *[+-]?\d+ *'), TRY_CAST(f[1] AS BIGINT), NULL) AS whole_id,
    f[1] AS id, f[2] AS age, f[3] AS sex, f[4] AS dataset, f[5] AS cp, f[6] AS trestbps, f[7] AS chol, f[8] AS fbs,
    f[9] AS restecg, f[10] AS thalch, f[11] AS exang, f[12] AS oldpeak, f[13] AS slope, f[14] AS ca, f[15] AS thal,
    f[16] AS num, f[17] AS note
FROM split
