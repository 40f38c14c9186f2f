WITH readings AS (
    UNPIVOT (${observed_patients}) ON age, trestbps, chol, thalch, oldpeak, ca INTO NAME variable VALUE value
), ranks AS (
    SELECT
        variable,
        has_heart_disease,
        count(*) OVER (PARTITION BY variable, value) AS ties,
        rank() OVER (PARTITION BY variable ORDER BY value) + (ties - 1) / 2 AS r
    FROM readings
), sums AS (
    SELECT
        variable,
        count(r) FILTER (has_heart_disease = 0) AS n0,
        count(r) FILTER (has_heart_disease = 1) AS n1,
        n0 + n1 AS n,
        IF(n0 > 0, sum(r) FILTER (has_heart_disease = 1) - n1 * (n1 + 1) / 2, NULL) AS u,
        IF(max(ties) < n, n0 * n1 / 12 * (n + 1 - sum(ties * ties - 1) / (n * (n - 1))), NULL) AS variance
    FROM (${measurements} UNION ALL SELECT 'ca')
    LEFT JOIN ranks USING (variable)
    GROUP BY variable
), statistics AS (
    SELECT *, (u - n0 * n1 / 2) / sqrt(variance) AS z, z * z AS chi2, 1 AS dof FROM sums
)
SELECT
    variable, n0 AS n_no_disease, n1 AS n_disease, u AS u_statistic, u / (n0 * n1) AS auc,
    round(z, 4) AS z_score, round(${chi_square_tail}, 6) AS p_value
FROM statistics
