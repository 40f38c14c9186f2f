WITH uploads AS (
    SELECT
        file_id, min(uploaded_at) AS uploaded_at, count(*) AS record_count,
        list((line_no, line_text) ORDER BY line_no) AS content
    FROM upload_lines
    WHERE line_no <> 1 AND regexp_matches(line_text, '[^\x00-\x20]')
    GROUP BY file_id
)
SELECT
    file_id, uploaded_at, record_count,
    first(file_id) OVER (PARTITION BY content ORDER BY uploaded_at, file_id) AS original_file_id
FROM uploads
QUALIFY file_id <> original_file_id
