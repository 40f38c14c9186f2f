WITH pairs AS (SELECT 0 AS part, * FROM (${tested_categories}))
SELECT
    variable, 'Chi-Square' AS test_type, round(chi2, 4) AS chi2_statistic, dof AS degrees_of_freedom,
    round(p, 6) AS p_value, round(v, 4) AS cramers_v,
    CASE WHEN v >= 0.5 THEN 'Large' WHEN v >= 0.3 THEN 'Medium' WHEN v >= 0.1 THEN 'Small'
         ELSE 'Negligible' END AS effect_size,
    IF(p < 0.05, 'Yes', 'No') AS significant
FROM (${independence_tests})
