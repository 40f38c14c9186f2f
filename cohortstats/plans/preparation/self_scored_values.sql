-- The relation "raw", scored with its own fill values.
WITH observed AS (${observed_values}), means AS (${fill_values})
FROM (${scored_values})
