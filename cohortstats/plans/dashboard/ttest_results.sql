WITH samples AS (SELECT 0 AS part, * FROM (${measurements}) LEFT JOIN (${cleaned_readings}) USING (variable))
SELECT
    variable, 'Independent T-Test' AS test_type,
    round(mean0, 2) AS mean_no_disease, round(mean1, 2) AS mean_disease, round(mean1 - mean0, 2) AS mean_difference,
    round(t, 4) AS t_statistic, round(p, 6) AS p_value,
    IF(p < 0.05, 'Yes', 'No') AS significant, 0.05::DOUBLE AS significance_level
FROM (${pooled_t_tests})
