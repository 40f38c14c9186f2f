WITH readings AS (UNPIVOT (${observed_exams}) ON age, trestbps, chol, thalch, oldpeak INTO NAME variable VALUE value),
samples AS (SELECT 0 AS part, * FROM (${measurements}) LEFT JOIN readings USING (variable))
SELECT
    variable, n0 AS n_no_disease, n1 AS n_disease, mean0 AS mean_no_disease, mean1 AS mean_disease,
    round(t, 4) AS t_statistic, round(p, 6) AS p_value
FROM (${pooled_t_tests})
