WITH pairs AS (SELECT dataset AS part, * FROM (${tested_categories}))
SELECT
    part AS dataset, variable, n, round(chi2::DECIMAL(38, 10), 4)::DOUBLE AS chi2_statistic,
    dof AS degrees_of_freedom, round(p, 6) AS p_value,
    round(v::DECIMAL(38, 10), 4)::DOUBLE AS cramers_v, min_expected
FROM (${independence_tests})
