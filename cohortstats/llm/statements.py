"""DuckDB reference queries over ``documents`` for the expected output, or fixed columns, of some corpus jobs."""

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT
    doc_id,
    min(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
    text_sha256
FROM digests
WINDOW copies AS (PARTITION BY text_sha256)
"""

TEXT_COUNTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_id,
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        [x FOR x IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM words
    WINDOW onward AS (PARTITION BY row_id ORDER BY place)
),
repeats AS (
    SELECT row_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_id, phrase) > 1
),
covered AS (
    SELECT row_id, count(DISTINCT place) AS n
    FROM (SELECT row_id, unnest([place, place + 1, place + 2]) AS place FROM repeats)
    GROUP BY row_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_id)
"""
