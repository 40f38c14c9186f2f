WITH samples AS (SELECT 0 AS part, variable, y AS has_heart_disease, x AS value FROM (${lineitem_amounts})),
pairs AS (
    SELECT
        0 AS part,
        unnest(['l_returnflag', 'l_linenumber']) AS variable,
        unnest([l_returnflag, l_linenumber::TEXT]) AS a,
        IF(l_linestatus = 'F', 1, 0) AS b
    FROM lineitem
), tests AS (
    SELECT variable, 'Independent T-Test' AS test_type, t AS statistic, IF(t IS NULL, NULL, d2) AS dof, p
    FROM (${pooled_t_tests})
    UNION ALL
    SELECT variable, 'Chi-Square', chi2, dof, p
    FROM unnest(['l_returnflag', 'l_linenumber']) AS variables(variable)
    LEFT JOIN (${independence_tests}) USING (variable)
)
SELECT
    variable, test_type, round(statistic, 4) AS statistic, dof AS degrees_of_freedom, round(p, 6) AS p_value,
    IF(p < 0.05, 'Yes', 'No') AS significant
FROM tests
