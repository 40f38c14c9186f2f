-- The relation "given", scored with the fill values of the study table.
WITH means AS (WITH observed AS (${observed_patients}) FROM (${fill_values})),
observed AS (WITH raw AS (FROM given) FROM (${observed_values}))
FROM (${scored_values})
