WITH readings AS (
    SELECT
        variable, severity, value,
        avg(value) OVER (PARTITION BY variable) AS centre,
        avg(value) OVER (PARTITION BY variable, severity) AS group_mean,
        min(value) OVER (PARTITION BY variable, severity) AS group_min
    FROM (${cleaned_readings})
    WHERE value IS NOT NULL
), squares AS (
    SELECT
        variable,
        count(value) AS n,
        count(DISTINCT severity)::INT AS group_count,
        group_count - 1 AS d1,
        n - group_count AS d2,
        sum((group_mean - centre) ** 2) AS between_groups,
        sum((value - group_mean) ** 2) AS within_groups,
        IF(d1 > 0 AND bool_or(value > group_min), between_groups / d1 / (within_groups / d2), NULL) AS f,
        IF(min(value) < max(value), between_groups / sum((value - centre) ** 2), NULL) AS eta
    FROM (${measurements})
    LEFT JOIN readings USING (variable)
    GROUP BY variable
)
SELECT
    variable, n, group_count, round(f, 4) AS f_statistic, round(${f_tail}, 6) AS p_value, round(eta, 4) AS eta_squared
FROM squares
