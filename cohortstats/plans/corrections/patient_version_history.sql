SELECT
    change_id,
    id,
    (count(*) FILTER (NOT is_delete) OVER in_order)::INT AS version,
    changed_at AS valid_from,
    lead(changed_at) OVER in_order AS valid_to,
    lead(IF(is_delete, 'withdrawal', 'correction')) OVER in_order AS ended_by,
    dataset,
    num
FROM (SELECT DISTINCT * FROM patient_changes)
WINDOW in_order AS (PARTITION BY id ORDER BY changed_at, change_id)
QUALIFY NOT is_delete
