WITH raw AS (${deduplicate_patients}),
people AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, sex, age_group, num > 0 ORDER BY id) AS turn
    FROM (${observed_values})
    WHERE dataset IS NOT NULL AND sex IS NOT NULL AND age IS NOT NULL AND num >= 0
)
SELECT ill.id AS case_id, well.id AS control_id, dataset, sex, age_group, ill.age - well.age AS age_gap
FROM people AS ill JOIN people AS well USING (dataset, sex, age_group, turn)
WHERE ill.num > 0 AND well.num = 0
