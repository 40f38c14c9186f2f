WITH samples AS (SELECT dataset AS part, * FROM (${cleaned_readings})),
adjusted AS (
    SELECT *, count(p) OVER () * p / row_number() OVER (ORDER BY p NULLS LAST) AS step FROM (${pooled_t_tests})
), rates AS (
    SELECT *, IF(p IS NULL, NULL, min(step) OVER (ORDER BY p DESC)) AS q FROM adjusted
)
SELECT
    part AS dataset, variable, n0 AS n_no_disease, n1 AS n_disease, round(t::DECIMAL(38, 10), 4)::DOUBLE AS t_statistic,
    round(p, 6) AS p_value, round(q, 6) AS q_value, IF(q < 0.05, 'Yes', 'No') AS significant
FROM rates
