-- The study table after the changes in the relation "received".
WITH deciding AS (
    FROM received QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS change_id FROM patients ANTI JOIN deciding USING (id)
UNION ALL
SELECT id, ${study_fields}, note, change_id FROM deciding WHERE NOT is_delete
